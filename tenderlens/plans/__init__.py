"""Batch jobs. Each connects operators to storage and is safe to rerun after an interruption."""
