"""Structured Streaming jobs: request validation, scoring and daily signal
performance over tables read as streams."""
