"""File-to-file jobs composed from operators; each takes input and output locations."""
