"""Queries for dashboards and analysts."""
