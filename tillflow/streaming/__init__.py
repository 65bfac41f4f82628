"""Structured Streaming jobs driven by object notifications."""
