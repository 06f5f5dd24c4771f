"""Structured Streaming jobs over landed order-line files.

Every job keeps its progress (and aggregate state) in a checkpoint folder and
writes through ``foreachBatch`` with an idempotent merge, so a batch that is
replayed after a failure or restart changes nothing the second time.
"""
