"""Structured Streaming jobs that follow staging landing folders.

Each job reads append-only folders of staged rows as file streams and
applies every micro-batch with ``foreachBatch`` to versioned warehouse
tables.  Batches are applied by version comparison, so a replayed,
reordered or split batch changes nothing beyond one pass, and the
streaming checkpoint records progress per source so a restart resumes
without loss or double application.
"""
