"""Readers for trip files, lookups and the feature checkpoint."""
