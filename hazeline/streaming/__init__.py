"""Structured Streaming jobs. Each returns a writer, which ``hazeline.streaming.running`` starts."""
