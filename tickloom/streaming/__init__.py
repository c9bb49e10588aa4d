"""Structured Streaming transformations and sinks over landed quotes."""
