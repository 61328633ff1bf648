"""Queries that move payments and scores between messages, tables and files."""
