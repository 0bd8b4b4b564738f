"""Reference implementations of the jobs in plain DuckDB SQL, using the default rules.

The statements live in ``plans/sql`` and ``streaming/sql`` and are named after their jobs. They
favor readability over scalability: they compare every video with every file. The tests check job
output against them. An ``-- include NAME`` line expands to the common table expressions in
``plans/sql/common/NAME.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_INCLUDE = re.compile(r"^-- include (\w+)$", re.MULTILINE)


def load_statements() -> dict[str, str]:
    """Return the available SQL statements, with includes expanded, keyed by job name."""
    package = files("clipkeep")
    common_dir = package / "plans" / "sql" / "common"

    def expand_includes(file: Traversable) -> str:
        return _INCLUDE.sub(
            lambda match: expand_includes(common_dir / f"{match[1]}.sql"),
            file.read_text("utf-8"),
        )

    return {
        file.name.removesuffix(".sql"): expand_includes(file)
        for subpackage in ("plans", "streaming")
        for file in (package / subpackage / "sql").iterdir()
        if file.name.endswith(".sql")
    }
