"""Queries that compute, store and validate historical features."""
