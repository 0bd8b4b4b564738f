"""Spark jobs that track video backups: library contents, saved videos and missing videos."""

__version__ = "0.1.0"
