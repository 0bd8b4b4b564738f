"""Helpers for building small synthetic test corpora."""

import random
from itertools import product

from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    score label count first wanted_id _route fingerprint node words size place shingle passage
    candidates spans patterns bytes id name target draw copy shard position payload length block
""".split()

_VOCABULARY = list(
    map("".join, product("bdfgklmprst", "aeiouéö", ("", "l", "nd", "ra", "z")))
)


def generate_text(seed, word_count):
    return " ".join(random.Random(seed).choices(_VOCABULARY, k=word_count))


def create_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text[, source])`` rows, plus ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame([(*row, "web")[:3] for row in rows], DOCUMENTS_SCHEMA)
    return add_conflicting_columns(df)


def add_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def make_edge_case_rows(first_id):
    """Return rows with null, empty, blank and very long texts, a duplicate, a null id and null source."""
    texts = [None, "", " \t\n", generate_text(-1, 70_000), generate_text(-2, 30)]
    rows = [(first_id + offset, text, "web") for offset, text in enumerate(texts)]
    return [
        *rows,
        rows[-1],
        (None, generate_text(-3, 30), "web"),
        (first_id + 5, generate_text(-4, 30), None),
    ]


def get_texts_by_id(rows):
    """Map each non-null id to its text, matching how operators keyed by id treat the rows."""
    return {row[0]: row[1] for row in rows if row[0] is not None}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
