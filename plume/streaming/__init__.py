"""Structured Streaming jobs: register submissions and model files processed as they arrive."""
