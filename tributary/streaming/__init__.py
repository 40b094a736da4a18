"""Structured Streaming flows over landed snapshot files."""
