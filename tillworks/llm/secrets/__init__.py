"""Detect and redact credentials using fixed patterns and randomness scoring."""
