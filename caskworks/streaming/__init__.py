"""Structured Streaming jobs over invoice lines arriving in load order."""
