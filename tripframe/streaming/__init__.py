"""Structured Streaming versions of the cleaning, the reports and the staged-line ingest.

Each query reads trip files as they arrive in a folder, keeps its progress and state in a
checkpoint folder, and writes to a table that a restart brings to the same end state: file
sinks are exactly-once, and tables rewritten from foreachBatch are written idempotently per
micro-batch.
"""
