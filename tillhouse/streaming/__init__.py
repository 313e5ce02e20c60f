"""Structured Streaming jobs that keep stored tables up to date.

No job uses a watermark, because late data must never be dropped. State therefore grows with the
data and is kept on disk: in RocksDB where Spark's stateful operators are suitable, otherwise in the
stored tables themselves. Results are independent of arrival order, batch boundaries and restarts.
"""
