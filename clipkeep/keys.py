"""Grouping and join keys shared across jobs."""

ACCOUNT = ("account_id",)
RUN = ("account_id", "run_no")
SCAN = ("account_id", "run_no", "phase")
VIDEO = ("account_id", "url")
FILE = ("account_id", "file_name")
RUN_VIDEO = ("account_id", "run_no", "url")
RUN_FILE = ("account_id", "run_no", "file_name")
PAIR = ("account_id", "url", "file_name")
