"""Batch jobs that update stored tables. Each is safe to interrupt at any point and rerun."""
