"""Structured Streaming versions of the warehouse jobs.

A ledger must not drop late-arriving rows, so none of these streams uses a watermark. Each micro-batch is merged
into stored tables so that the result is independent of batch boundaries, arrival order and duplicates.
"""
