"""Structured Streaming jobs that maintain keyed tables from feeds read as streams."""
