"""Reconstruct run activity from log files, for accounts whose browsers report no other data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipkeep.keys import ACCOUNT
from clipkeep.operators.joins import lookup_join
from clipkeep.operators.ranking import add_running_totals
from clipkeep.session import checkpoint, resolve_output_folder
from clipkeep.sources.logs import read_logs
from clipkeep.sources.store import publish

# Patterns for run progress messages. The capture group, if any, extracts the message's value.
MESSAGE_PATTERNS = {
    "start": r"Starting login process",
    "title": r"Found video name: '(.*)'\r?\z",
    "visit": r"Visiting (.*)",
    "click": r"Clicked Download button",
    "end": r"COMPLETED!",
}


def load_run_logs(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the logs at ``folder/<account_id>.log`` into a table of video visits.

    A session spans one login to the next. Each visit has the ``title`` logged directly before it,
    the number of clicks that follow it in its session, and ``is_completed`` if the session later
    completed. Writes ``log_records``, ``logged_visits`` and ``stray_log_lines`` (text that belongs
    to no record). Reloading the logs after they have grown overwrites all three.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    records, unparsed_lines = read_logs(spark, folder)
    publish(unparsed_lines, f"{output_dir}/stray_log_lines", totals={"stray": F.lit(1)})
    return publish(
        extract_visits(publish(records, f"{output_dir}/log_records")),
        f"{output_dir}/logged_visits",
    )


def extract_visits(records: DataFrame) -> DataFrame:
    """Return one row per visit record, without holding a whole log or session in memory."""
    kind = F.col("kind")
    record_no = F.col("record_no")
    kind_cases = (
        F.when(F.col("message").rlike(_build_message_pattern(name)), name)
        for name in MESSAGE_PATTERNS
    )
    classified = records.withColumn("kind", F.coalesce(*kind_cases)).where(
        kind.isNotNull()
    )
    counters = {"visit_no": kind == "visit", "session_no": kind == "start"}
    events = checkpoint(
        add_running_totals(classified, ACCOUNT, ["record_no"], counters)
    )

    session_key = [*ACCOUNT, "session_no"]
    titles = events.where(kind == "title").select(
        *ACCOUNT,
        (record_no + 1).alias("record_no"),
        _extract_message_value("title").alias("title"),
    )
    click_counts = (
        events.where(kind == "click").groupBy(*session_key, "visit_no").count()
    )
    session_ends = (
        events.where(kind == "end")
        .groupBy(session_key)
        .agg(F.max(record_no).alias("end_no"))
    )
    visits = (
        events.where(kind == "visit")
        .join(titles, [*ACCOUNT, "record_no"], "left")
        .join(click_counts, [*session_key, "visit_no"], "left")
    )
    return lookup_join(visits, session_ends, session_key, "left").select(
        *ACCOUNT,
        "visit_no",
        "session_no",
        "logged_at",
        _extract_message_value("visit").alias("url"),
        "title",
        F.zeroifnull("count").alias("click_count"),
        (F.zeroifnull("end_no") > record_no).alias("is_completed"),
    )


def _build_message_pattern(kind: str) -> str:
    """Build a regex that allows leading indentation, symbols and counters like '[4/5] (3/20)'."""
    return f"(?s)^[^A-Za-z]*{MESSAGE_PATTERNS[kind]}"


def _extract_message_value(kind: str) -> Column:
    return F.regexp_extract("message", _build_message_pattern(kind), 1)
