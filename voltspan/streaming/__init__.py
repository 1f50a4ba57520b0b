"""Structured Streaming jobs over export files and the download listing as they arrive."""
