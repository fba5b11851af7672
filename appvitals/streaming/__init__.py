"""Streaming jobs that incrementally maintain the batch jobs' tables from log files.

Rows can arrive days late and must still be counted, so state is kept in date-partitioned tables
rather than in the state store. Old partitions then cost nothing until late data arrives for them.
"""
