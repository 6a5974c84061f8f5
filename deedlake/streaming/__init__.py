"""Structured Streaming jobs.

Sales arrive months late and late data must not be dropped, so no job uses a watermark. State is kept in
RocksDB or Parquet rather than on the heap. Micro-batch size is capped, which also bounds how much data a
hot key can send to one task.
"""
