"""sudsflow: Spark jobs that turn a laundry chain's raw feeds into a star schema.

Layers:

* ``sources``   -- readers and parsers for the landed inputs (API records, CSV lines,
  spreadsheet grids, statement text, e-mails, download listings).
* ``functions`` -- column expressions (text folding, locale numbers, dates, hashes).
* ``operators`` -- reusable DataFrame operators (idempotent raw store, version
  selection, grid cleanup, first-matching-rule classification, surrogate keys,
  constraint checks, window planning, graph components, history merge).
* ``plans``     -- the table jobs: raw ingest, silver, rules, gold, reports and audits.
* ``streaming`` -- Structured Streaming variants of the ingest and sales jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
