"""Batch jobs that write to the store. Each is safe to rerun after a failure."""
