"""Structured Streaming versions of the batch jobs, for unbounded sources.

No job uses a watermark, so late-arriving records are never dropped.
"""
