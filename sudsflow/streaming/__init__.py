"""Structured Streaming variants of the ingest and sales jobs.

Sources are folders that files land in; sinks are ``foreachBatch`` functions
that are safe to replay: a micro-batch re-run after a crash finds its rows
already stored (anti-joins on content keys) or its state writes uncommitted
(ignored until a commit marker names them), so restarts never duplicate rows.
"""
