"""Keyed tables kept current from a stream of change records."""
