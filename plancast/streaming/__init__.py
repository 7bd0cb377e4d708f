"""Structured Streaming jobs: continuous loading of landed files, running
monthly revenue, and replay of saved target edits.

Every stream writes through ``foreachBatch``.  A micro-batch writes its output
to its own ``batch_id=<n>`` folder in overwrite mode, so a batch replayed after
a crash replaces its own earlier attempt instead of adding to it; the stream's
checkpoint records which batches are committed.  Together that gives
exactly-once results across stops and restarts.
"""
