"""Streaming jobs. Each is called the same way as a batch job and returns its final stored table."""
