"""Structured Streaming jobs: cleaning, storing, purging and board refreshes.

Every job is a ``foreachBatch`` around the same DataFrame functions the batch
jobs use, with a checkpoint per query. Outputs are written once per batch id
(see ``livearrivals.sources.folders``), so a batch replayed after a restart
is skipped or absorbed by insert-if-absent: at-least-once delivery gives
exactly-once tables.
"""
