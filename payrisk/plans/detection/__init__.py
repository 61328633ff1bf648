"""Queries that find fraud patterns and linked accounts in the archive."""
