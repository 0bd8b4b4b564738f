"""Reconcile visits as they arrive and record matches in the ledger to avoid repeating work."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clipkeep.functions.text import strip
from clipkeep.keys import ACCOUNT, FILE, PAIR, VIDEO
from clipkeep.operators.ledger import aggregate_ledger_pairs
from clipkeep.operators.matching import Matcher
from clipkeep.operators.ranking import first_row_per_group
from clipkeep.operators.scans import current_folders
from clipkeep.rules import DEFAULT_RULES, Rules
from clipkeep.session import alongside, checkpoint, resolve_output_folder
from clipkeep.sources.ledger import StoredLedger
from clipkeep.sources.skipping import account_pushdown_filter
from clipkeep.sources.store import KeyedTable, StoredTable, read_output
from clipkeep.sources.tables import read_table
from clipkeep.sources.totals import count_by_value
from clipkeep.streaming.inputs import BATCH_COUNT, replay_table
from clipkeep.streaming.runtime import await_all, start, to_batches
from clipkeep.streaming.summaries import AccountSummary


def start_reconcile(
    visits: DataFrame,
    data_dir: str,
    out_dir: str,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Upsert into ``video_states`` and append each video's first unrecorded match to ``ledger``.

    The IDs and counts of earlier visits are kept in Spark's state store; ``video_states`` is only
    an output. Each micro-batch sees the current folders and ledgers in ``data_dir``, but reads them
    incrementally: only new input files and the stored rows for the batch's accounts. It commits the
    video states first and derives the ledger lines from the committed rows. Both writes use the
    batch label as an idempotency key, so a retry at any point neither changes a committed result
    nor appends duplicates.
    """
    spark = visits.sparkSession
    ledger = StoredLedger.open(read_table(spark, data_dir, "ledger_lines"), out_dir)
    staging_table = StoredTable(spark, f"{out_dir}/arrived_visits")
    totals = count_by_value("basis", ("id", "ledger", "title", "pending"))
    totals["new_lines"] = F.col("is_new_line")
    states_table = KeyedTable(spark, f"{out_dir}/video_states", VIDEO, totals=totals)
    folder_summary = AccountSummary(
        spark, data_dir, "folder_entries", f"{out_dir}/current_folders", current_folders
    )
    ledger_summary = AccountSummary(
        spark,
        data_dir,
        "ledger_lines",
        f"{out_dir}/collected_lines",
        _deduplicate_ledger_lines,
    )

    def reconcile_batch(batch_df: DataFrame, label: str) -> None:
        videos = staging_table.replace(batch_df, label)
        # Checkpoint only what the lookups and the matcher need, since they read it repeatedly.
        titles = checkpoint(videos.where("NOT is_total").select(*VIDEO, "title"))
        accounts = checkpoint(titles.select(*ACCOUNT).distinct())
        account_filter = account_pushdown_filter(accounts)

        def load_current_files() -> DataFrame:
            return checkpoint(
                folder_summary.rows_for(accounts, account_filter).select(*FILE)
            )

        with alongside(spark, load_current_files) as files_future:
            source_pairs = aggregate_ledger_pairs(
                ledger_summary.rows_for(accounts, account_filter)
            ).select(*PAIR, "line_no")
            appended_lines = ledger.table.rows_for(
                titles.select(*VIDEO), account_filter
            )
            appended_pairs = appended_lines.select(*PAIR, "line_no", "basis")
            pairs = checkpoint(
                source_pairs.unionByName(appended_pairs, allowMissingColumns=True)
            )
        visit_counts = videos.where("is_total").select(*VIDEO, "visit_count")
        committed_states = states_table.upsert(
            _compute_video_states(
                visit_counts, titles, files_future.result(), pairs, rules
            ),
            label,
        )
        ledger.append(
            committed_states.where("is_new_line").select(*PAIR, "basis"), ["url"], label
        )

    writer = to_batches(_aggregate_visit_counts(visits), staging_table, reconcile_batch)
    return [start(spark, writer, out_dir, "video_states", interval)]


def stream_reconcile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    batch_count: int = BATCH_COUNT,
) -> DataFrame:
    """Reconcile the visit stream against the current folders and return each video's state.

    ``basis`` is the type of rule that matched the file ('id', 'ledger' or 'title'), or 'pending'.
    A ledger line appended by this job does not upgrade a title match. Writes ``arrived_visits``,
    ``video_states`` and ``ledger``, and maintains the ``current_folders`` and ``collected_lines``
    lookup tables.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    visits = replay_table(spark, data_dir, "video_visits", output_dir, batch_count)
    await_all(start_reconcile(visits, data_dir, output_dir, rules))
    states = read_output(spark, f"{output_dir}/video_states")
    return states.select(*VIDEO, "basis", "file_name", "was_appended", "visit_count")


def _deduplicate_ledger_lines(lines: DataFrame) -> DataFrame:
    return first_row_per_group(lines, [*ACCOUNT, "line"], ["line_no"])


def _aggregate_visit_counts(visits: DataFrame) -> DataFrame:
    """Count distinct visits per video and ``title``, plus a per-video rollup flagged ``is_total``.

    Each micro-batch emits only the rows it updates: its titles and its videos' totals. Unlike a
    custom stateful function, this partially aggregates a hot video's visits before the shuffle.
    """
    is_total = F.col("is_total")
    return (
        visits.where(F.isnotnull("url"))
        .dropDuplicates(["visit_id"])
        .withColumn("is_total", F.explode(F.lit([False, True])))
        .groupBy(*VIDEO, is_total, F.when(~is_total, strip("title")).alias("title"))
        .agg(F.count("*").alias("visit_count"))
    )


def _compute_video_states(
    visit_counts: DataFrame,
    titles: DataFrame,
    files: DataFrame,
    pairs: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Return one state row per video in a micro-batch.

    Rows in ``pairs`` with a non-null ``basis`` were appended by this job.
    """
    matches = Matcher(ACCOUNT, rules.names).best_files(
        titles, files, pairs.drop("basis")
    )
    recorded_pairs = pairs.select(*PAIR, F.lit(True).alias("is_noted")).distinct()
    match = F.struct("file_name", "method", "is_noted").alias("match")
    state_parts = (
        visit_counts,
        matches.where(F.isnotnull("method"))
        .join(recorded_pairs, list(PAIR), "left")
        .select(*VIDEO, match),
        pairs.where(F.isnotnull("basis")).select(
            *VIDEO, F.col("file_name").alias("own_file")
        ),
    )
    method = F.col("match.method")
    matches_appended_line = F.col("match.file_name").eqNullSafe(F.col("own_file"))
    basis = (
        F.when(method.isNull(), "pending")
        .when(
            (method == "id") | ((method == "ledger") & ~matches_appended_line), method
        )
        .otherwise("title")
    )
    is_new_line = method.isNotNull() & F.isnull("match.is_noted") & F.isnull("own_file")
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), state_parts)
        .groupBy(*VIDEO)
        .agg(
            *(F.min(name).alias(name) for name in ("visit_count", "match", "own_file"))
        )
        .where(F.isnotnull("visit_count"))
        .select(
            *VIDEO,
            basis.alias("basis"),
            "match.file_name",
            (is_new_line | F.isnotnull("own_file")).alias("was_appended"),
            "visit_count",
            is_new_line.alias("is_new_line"),
        )
    )
