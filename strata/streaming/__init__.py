"""Structured Streaming jobs over landed files: bronze ingestion, upserts of
the current tables, running totals, alerts and continuous answering.

Every job reads a landing folder with a declared schema, keeps its progress
in a checkpoint folder and runs with ``trigger(availableNow=True)``: it
processes what has landed, in micro-batches, and stops.  A restart resumes
from the checkpoint, so no file is applied twice or lost.
"""
