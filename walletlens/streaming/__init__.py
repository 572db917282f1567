"""Structured Streaming versions of the de-duplication and the key reports."""
