"""Structured Streaming jobs over result, card and amendment deliveries."""
