"""Readers and writers: feed tables with declared schemas, CSV, HTML tables."""
