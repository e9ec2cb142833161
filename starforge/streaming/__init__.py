"""Structured Streaming jobs over delivered CRM files."""
