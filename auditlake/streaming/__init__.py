"""Structured Streaming variants: the audit log arrives as two streams.

Journals and details are read as file streams and land, per micro-batch, in a
bronze table cut by ranges of journal ids (dynamic overwrite, so a replayed
epoch replaces its own rows).  Each epoch then opens only the ranges its rows
fall in and replaces what they alter: those ranges of the change export and of
the status counts, and the snapshot days of the touched issues.  Progress lives
in the stream checkpoint, so a restart resumes without loss or duplicates.
"""
