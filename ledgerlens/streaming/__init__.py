"""Structured Streaming jobs that keep ledger views up to date as rows arrive.

Each stream keeps its progress and aggregation state in a checkpoint folder and writes
every micro-batch's changed rows through an idempotent, atomically committed changelog
sink, so a stop and restart neither loses nor double-counts rows.
"""
