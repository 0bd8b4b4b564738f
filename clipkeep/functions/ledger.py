"""Parse and format ledger lines of the form ``url|file name``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clipkeep.functions.text import WHITE_SPACE, strip

SEPARATOR = "|"


def has_separator(line: Column | str) -> Column:
    """Return whether the line contains the separator, or null for a null line."""
    return F.contains(line, F.lit(SEPARATOR))


def parse_line(line_col: str) -> dict[str, Column]:
    """Split the stripped line at its first separator into ``url`` and ``file_name``.

    Both are null if the line has no separator.
    """
    text = F.when(has_separator(line_col), F.col(line_col))
    trim_chars = F.lit(WHITE_SPACE)
    return {
        "url": F.ltrim(F.substring_index(text, SEPARATOR, 1), trim_chars),
        "file_name": F.rtrim(
            F.substr(text, F.instr(line_col, SEPARATOR) + 1), trim_chars
        ),
    }


def format_line(url: Column | str, file_name: Column | str) -> Column:
    """Format a URL and file name as a stripped ledger line."""
    return strip(F.concat(url, F.lit(SEPARATOR), file_name))
