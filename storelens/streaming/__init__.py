"""Structured Streaming jobs that incrementally update tables from live feeds.

Sales lines can arrive weeks late and must not be dropped, so a watermark on the sale date could
never safely evict state. The target table serves as the state instead: each micro-batch is
pre-aggregated and then merged exactly once into only the affected partitions.
"""
