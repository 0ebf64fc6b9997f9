"""Structured Streaming jobs that incrementally update stored tables.

Corrections can arrive months late and must still be applied, so no watermark could safely evict
state. State is therefore kept in stored tables rather than on the executors: each micro-batch reads
the affected rows and writes the changes. Writes are tagged with the batch ID, which gives
exactly-once semantics.
"""
