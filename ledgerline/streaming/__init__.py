"""Incremental pickup of daily files with Structured Streaming.

Every stream reads a folder with a file source, records processed files in
its checkpoint, and runs with ``trigger(availableNow=True)``: each start
processes what has arrived and stops, so a restart resumes exactly after the
last committed batch. Sinks are idempotent — each batch or date overwrites
its own partition — so a replayed batch writes nothing twice.
"""
