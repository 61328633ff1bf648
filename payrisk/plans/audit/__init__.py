"""Queries that load and reconcile the audit trail and the trigger log."""
