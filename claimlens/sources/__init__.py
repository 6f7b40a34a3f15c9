"""Readers with declared column types, coordinate-line readers and sinks."""
