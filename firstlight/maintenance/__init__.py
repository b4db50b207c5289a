"""Idempotent batch jobs that load, repair and prune the stored tables."""
