"""Structured Streaming jobs that update results as new data arrives."""
