"""Structured Streaming jobs over the incoming document feed."""

from nbflow.streaming.upsert import UpsertTable

__all__ = ["UpsertTable"]
