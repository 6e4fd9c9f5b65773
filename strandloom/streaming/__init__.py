"""Structured Streaming jobs that update results incrementally as reads, calls or hits arrive.

Each job monitors a folder of Parquet files and writes its checkpoint and results to its own folder.
It can be stopped and restarted at any time. Rows may be late, duplicated or out of order: the result
always matches the batch operator over all input so far. This rules out watermarks, so each job keeps
only the state needed for exact results.
"""
