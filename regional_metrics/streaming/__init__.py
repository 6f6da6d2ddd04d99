"""Structured Streaming jobs: dose files and case releases applied as they arrive."""
