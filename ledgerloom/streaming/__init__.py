"""Structured Streaming jobs: landing ingest, staging, account history, current loans.

Each job reads newly arrived files with a declared schema, keeps its
progress in a checkpoint folder, and is safe to stop and restart: a file is
processed once, and a replayed micro-batch changes nothing.
"""
