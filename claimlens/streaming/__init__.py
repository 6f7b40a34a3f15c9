"""Structured Streaming versions of claim pricing and curation."""
