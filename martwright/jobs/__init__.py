"""Batch write jobs: the full refresh, the restartable daily run, partitioned facts and samples."""
