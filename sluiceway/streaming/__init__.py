"""Structured Streaming jobs that update tables incrementally.

State is stored in tables rather than in watermark-bounded streaming state, so late data is never dropped.
"""
