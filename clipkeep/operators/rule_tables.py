"""Apply a user-supplied rule table without joining it to the data."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, Row

from clipkeep.session import checkpoint

RULES_PER_PASS = 1_000


def apply_rules(
    rule_table: DataFrame,
    evaluate: Callable[[list[Row]], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Collect the rules and pass them to ``evaluate``, which embeds them in its plan as literals.

    Each plan gets at most ``rules_per_pass`` rules. A larger table is evaluated in batches, and
    ``combine`` merges the union of their results.
    """
    rules = rule_table.take(rules_per_pass + 1)
    if len(rules) <= rules_per_pass:
        return evaluate(rules)
    rule_iter = rule_table.toLocalIterator()
    batches = iter(lambda: list(islice(rule_iter, rules_per_pass)), [])
    return combine(
        reduce(
            DataFrame.unionByName, (checkpoint(evaluate(batch)) for batch in batches)
        )
    )
