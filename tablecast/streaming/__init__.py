"""Structured Streaming jobs that incrementally update stored results as rows arrive.

Late data is always accepted, so there are no watermarks: state grows with the number of keys and is kept in RocksDB or
in bucketed tables, never on the heap. Each micro-batch writes the current value of the rows it affects, so replaying a
batch after a restart is idempotent.
"""
