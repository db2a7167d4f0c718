"""Structured Streaming jobs that keep warehouse tables up to date.

These jobs do not use watermarks: vendors restate usage months later, and a watermark would drop
those corrections as late data. Micro-batch processing is idempotent, so replays are safe.
"""
