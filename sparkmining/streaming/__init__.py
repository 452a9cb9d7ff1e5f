"""Structured Streaming jobs: validated ingestion and incrementally kept results.

Every job reads a line stream and does its work per micro-batch in
``foreachBatch``. With the checkpointed source offsets each line counts exactly
once across stops and restarts: ingested lines and daily counts are written under
``batch_id=<n>``, which a replayed batch replaces, and index counts, co-occurrence
and triangles are kept in bucketed tables that skip batches applied before.
"""
