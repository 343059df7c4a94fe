"""Structured Streaming jobs that incrementally update warehouse tables.

Late rows must never be dropped, so watermarks cannot be used to evict state. Jobs therefore keep their state in
tables partitioned by month, and each micro-batch reads only the partitions it touches. This also lets joins salt hot
keys, which Spark's stateful operators would process in a single task.
"""
