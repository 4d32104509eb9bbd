"""Live transit arrival predictions on Spark.

The package turns raw JSON arrival feeds into typed prediction rows, keeps the
first stored row per (vehicle, stop, expected arrival), expires rows past their
time-to-live and serves a per-line board of imminent arrivals in London time.
The same DataFrame functions run in batch jobs and in Structured Streaming.

Modules:

- ``schema``: wire, clean, table and board schemas, the unique key and limits.
- ``functions``: column-level building blocks (payload decoding and parsing,
  time handling, text normalisation, JSON wire form).
- ``operators``: DataFrame -> DataFrame steps (cleaning, validation, keep-first,
  insert-if-absent, expiry, the board, feed and reject reports).
- ``sources``: readers and writers (tables, topics as folders or Kafka, the
  versioned arrivals table, the HTTP feed data source).
- ``plans``: whole jobs composed from the operators, batch and tick replays.
- ``streaming``: Structured Streaming jobs for cleaning, storing and boards.
- ``jobs`` and ``stream_jobs``: one function per named batch or streaming
  job taking ``(spark, tables_dir)``.
"""

__all__ = ["schema"]
