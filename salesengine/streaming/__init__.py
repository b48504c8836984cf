"""Structured Streaming jobs over landing folders of load batches."""
