"""Incremental jobs: streams and batch-by-batch merges that survive restarts."""
