"""Queries that score the archive in batch."""
