"""Structured Streaming jobs that incrementally update result tables as files arrive.

Late rows are never dropped and duplicates are detected however late they arrive, so the jobs use no
watermarks and keep their state in RocksDB. Restarting a job with the same destination resumes from its checkpoint.
"""
