"""Lookup indexes stored under ``indexes/`` in the output folder and automatically synced with their sources."""
