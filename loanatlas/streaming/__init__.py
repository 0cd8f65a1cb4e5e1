"""Structured Streaming jobs that keep warehouse tables up to date.

Late data is always accepted, so no job uses a watermark. Micro-batch writes are idempotent, so
restarting a stream against the same warehouse neither loses nor duplicates rows.
"""
