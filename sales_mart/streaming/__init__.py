"""Structured Streaming jobs over landing invoice deliveries.

Each job reads invoice lines as a file stream and applies every micro-batch
with ``foreachBatch``. Writes are keyed by the micro-batch id (a replayed
micro-batch replaces its own output), and progress lives in the checkpoint,
so a stopped stream resumes without loss or double counting.
"""
