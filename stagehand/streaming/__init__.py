"""Structured Streaming jobs over notification, listing and hire streams."""
