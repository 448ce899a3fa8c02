"""Structured Streaming jobs that keep stored tables up to date, with exactly-once semantics across restarts.

``jobs`` builds the stream writers; the caller supplies a trigger and a checkpoint location. ``replays``
defines the named queries that replay a data directory's input tables through those jobs.
"""
