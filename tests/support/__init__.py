"""Synthetic tables, brute-force reference implementations, and result comparison helpers."""
