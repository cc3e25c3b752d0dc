"""Structured Streaming jobs that read from landing directories.

Responses can be duplicated or arrive days late, and none may be dropped, so no job uses a
watermark. Table writes are idempotent, so micro-batches can be replayed safely.
"""
