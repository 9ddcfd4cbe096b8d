"""Incremental maintenance of fact tables.

Streams use ``foreachBatch`` with the micro-batch id as a write key: a replayed batch
rewrites exactly the partitions it wrote before, so a restart from the checkpoint never
loses or double counts rows.
"""
