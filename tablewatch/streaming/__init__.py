"""Structured Streaming forms of the activity measures."""
