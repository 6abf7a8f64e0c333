"""Reusable ``DataFrame -> DataFrame`` steps for entity-by-day panels."""
