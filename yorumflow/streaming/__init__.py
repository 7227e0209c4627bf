"""Structured Streaming jobs over the capture manifest and response landings."""
