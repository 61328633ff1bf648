"""Idempotent batch jobs that load tables. Rerunning a job does not write duplicate rows."""
