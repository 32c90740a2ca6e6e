"""Structured Streaming jobs over arriving card records, API pages and search logs."""
