"""Structured Streaming jobs that read from the landing directories.

Data can arrive months late and must not be dropped, so no stream sets a watermark. State that
grows with the feed is persisted in tables rather than in the state store. Every micro-batch is
idempotent, so restarting from a checkpoint applies each file exactly once.
"""
