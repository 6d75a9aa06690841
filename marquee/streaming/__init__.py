"""Incremental movie jobs over files as they arrive.

Streams read CSV line files with Spark's file-stream source, which records
every file it has taken in the stream's checkpoint folder, so a file is
counted exactly once however often the job stops and restarts.  Running
totals live in Spark's state store in the same folder.  After each
micro-batch the current result is published as a snapshot tagged with the
batch number; readers take the newest snapshot.
"""
