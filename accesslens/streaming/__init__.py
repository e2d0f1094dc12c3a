"""Structured Streaming jobs: log lines arrive as files and reports stay up to date.

Every job reads a folder that receives Parquet files of log lines (``line_id, file_name,
line_no, value``) or collector rows, keeps its progress and state in a checkpoint folder, and
writes idempotently (a replayed micro-batch rewrites its own output), so stopping and
restarting never loses or duplicates a row.
"""
