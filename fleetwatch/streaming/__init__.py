"""Structured Streaming jobs: capture, cleaning, detection and their companions.

Each job wires the operators between a streaming source and an append-only
table sink with its own checkpoint.  ``available_now=True`` processes what is
there and stops (bounded replays, tests, backfills); otherwise the job runs on
its processing-time trigger.
"""

__all__ = [
]
