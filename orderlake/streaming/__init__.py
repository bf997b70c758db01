"""Structured Streaming jobs that keep tables up to date between daily batch runs.

Each job takes streaming DataFrames and a lake, and returns a writer that checkpoints to that lake.
The caller sets the trigger. The jobs do not use watermarks because late data must never be dropped.
"""
