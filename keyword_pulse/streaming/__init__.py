"""Structured Streaming jobs.

Every sink writes through ``foreachBatch`` into folders named by micro-batch
id and overwrites them, so a micro-batch replayed after a failure replaces
its own output instead of adding a second copy.  Keyed state that must
outlive a restart is either Spark's state store (streaming aggregations) or
a small versioned table per micro-batch (running totals, upserted reports),
always read from the version before the current micro-batch.
"""
