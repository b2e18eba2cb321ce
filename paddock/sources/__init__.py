"""Readers and writers for the race tables."""
