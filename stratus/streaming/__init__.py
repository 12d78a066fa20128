"""Structured Streaming jobs: micro-batches processed with foreachBatch, progress kept in a
streaming checkpoint, state kept in stored tables so a restart converges to the batch result."""
