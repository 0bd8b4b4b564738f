"""Column-level helpers for text, URLs, file names, ledger lines, timestamps and HTML pages."""
