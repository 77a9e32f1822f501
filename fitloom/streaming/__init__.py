"""Structured Streaming versions of the ingest, scoring and labeling jobs.

Every stream keeps its progress in a checkpoint folder and writes each
micro-batch idempotently (a batch's output lives under its batch id and a
replayed batch overwrites exactly that output), so a restart after a
failure neither loses nor repeats rows.
"""
