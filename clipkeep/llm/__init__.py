"""Operators that prepare a text corpus for training: filter, deduplicate, redact, mix and archive.

Nothing else in clipkeep imports this package. Operators read only the columns they reference, so
extra columns may have any name.
"""
