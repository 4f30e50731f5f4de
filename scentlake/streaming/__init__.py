"""Streaming jobs that keep tables up to date as raw batches arrive.

Corrections can arrive arbitrarily late, so no watermark can evict state, and keys can be too skewed for one task to
process. State is therefore stored in tables: each micro-batch looks up its keys and appends the changes, and hot keys
are pre-aggregated or split as in the batch jobs. Every write is idempotent, so a micro-batch retried after a failure
takes effect exactly once.
"""
