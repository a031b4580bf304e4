"""Structured Streaming jobs that incrementally update stored tables.

Reports can arrive days late and must not be dropped, so no job sets a watermark. Historical state is stored in
tables partitioned by day, and each micro-batch reads back only as far as the earliest partition it affects.
"""
