"""Curate the three daily feeds into validated tables with one row per business key."""
