"""Continuous versions of the mart's jobs, fed by files landing in a folder."""
