"""Structured Streaming jobs that validate, score and aggregate incoming rows."""
