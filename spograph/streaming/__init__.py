"""Structured Streaming jobs over arriving line files and lookups."""
