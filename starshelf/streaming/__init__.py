"""Structured Streaming jobs that process incoming deliveries."""
