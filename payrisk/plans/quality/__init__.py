"""Queries that run data quality checks on stored tables."""
