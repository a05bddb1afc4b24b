"""Structured Streaming jobs that preprocess, aggregate and score incoming rows."""
