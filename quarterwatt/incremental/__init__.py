"""Batch jobs that update stored tables incrementally. Each is safe to rerun after an interruption at any point."""
