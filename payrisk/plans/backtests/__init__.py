"""Queries that backtest rules and settings against reported or synthetic fraud."""
