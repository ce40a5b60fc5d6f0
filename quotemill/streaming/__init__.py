"""Streaming jobs that update tables incrementally as files arrive.

Each job has two entry points. ``follow_*`` reads files from an inbox and persists its tables and
checkpoints in a store directory, so it can be stopped and restarted at any time. The other replays a stored
table through the same code, to backfill a store or validate it against the batch jobs.
"""
