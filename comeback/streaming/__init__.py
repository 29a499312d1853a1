"""Streaming jobs that incrementally update tables as Parquet files arrive in a directory.

Each job checkpoints under `output`, processes the files added since its last run and returns its table.
With `follow`, it runs until stopped instead. Results are independent of batch boundaries, arrival order and
restarts, and late rows are never dropped.
"""
