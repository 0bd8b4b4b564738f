"""Queries that run each operator on a full corpus with production settings and summarize it.

The corpus directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages``
and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipkeep.llm.collocations import MiningConfig, collocations
from clipkeep.llm.decontamination import find_contamination
from clipkeep.llm.expressions import nested_literal
from clipkeep.llm.frames import read_corpus_table, spread
from clipkeep.llm.learning import is_held_out, training_labels
from clipkeep.llm.line_dedup import drop_shared_lines
from clipkeep.llm.mixing import MixConfig, plan_mix
from clipkeep.llm.neighbours import nearest_neighbours
from clipkeep.llm.page_archive import (
    archive_pages,
    base32_sha1,
    read_responses,
    read_revisits,
)
from clipkeep.llm.personal_data import BASE_RECOGNISERS, find_personal_data
from clipkeep.llm.quality import score_quality, train_quality_model
from clipkeep.llm.repeats import remove_repeats, find_repeated_passages
from clipkeep.llm.secret_examples import generate_synthetic_findings
from clipkeep.llm.secret_scan import scan_secrets, train_secret_model
from clipkeep.llm.simhash import near_duplicate_groups
from clipkeep.llm.toxicity import (
    TOXICITY_THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)
from clipkeep.llm.whitening import fit_whitening, whiten
from clipkeep.session import resolve_output_folder

MIX_CONFIG = MixConfig(weights=(5, 2, 1), share=1.0, max_repeats=3)
TOP_PHRASE_LIMIT = 2_000

# Reference implementations of ``shared_line_removal`` and ``top_collocations`` in DuckDB SQL.
SHARED_LINE_REMOVAL_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS goes FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""
TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\n-\r]')), '[^ \t]+') AS words
    FROM documents
), uses AS (
    SELECT lang, words, size, unnest(range(1, len(words) - size + 2)) AS start
    FROM pieces, range(1, 6) AS sizes(size)
), counts AS (
    SELECT lang, size, array_to_string(words[start:start + size - 1], ' ') AS phrase, count(*) AS a
    FROM uses GROUP BY ALL HAVING a >= 100
), cuts AS (
    SELECT *, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS cut
    FROM counts AS own
    WHERE NOT EXISTS (
        SELECT 1 FROM counts AS longer
        WHERE longer.lang = own.lang AND longer.size > own.size AND longer.a >= own.a
          AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' '))
), scored AS (
    SELECT cuts.lang, cuts.phrase, cuts.a, head.a AS l, tail.a AS r, n,
           (1000::HUGEINT * cuts.a * n // (head.a::HUGEINT * tail.a))::BIGINT AS score
    FROM cuts
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
    JOIN counts AS head
      ON head.lang = cuts.lang AND head.phrase = array_to_string(words[1:cut], ' ')
    JOIN counts AS tail
      ON tail.lang = cuts.lang AND tail.phrase = array_to_string(words[cut + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix with source weights cycling 5, 2 and 1."""
    return plan_mix(_read_documents(spark, data_dir), MIX_CONFIG).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        F.concat_ws(",", F.col("shards").cast("array<string>")).alias("shards"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages to the new directory ``out_dir`` and read back each record's metadata."""
    path = resolve_output_folder(spark, out_dir)
    archive_pages(read_corpus_table(spark, data_dir, "pages"), path)
    responses = read_responses(spark, path).select(
        "page_id",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        F.lit("response").alias("record_type"),
        F.lit(None).cast("bigint").alias("refers_to"),
    )
    revisits = read_revisits(spark, path).select(
        "page_id",
        "payload_length",
        F.substring_index("payload_digest", ":", -1),
        F.lit("revisit"),
        "refers_to_page_id",
    )
    return responses.union(revisits)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours (excluding self) of vectors with IDs divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, training without the held-out labels."""
    docs = _read_documents(spark, data_dir)
    labels = training_labels(read_corpus_table(spark, data_dir, "labels"), "quality")
    return _verdicts(score_quality(docs, train_quality_model(docs, labels)), 0.5)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group at Hamming distance <= 2."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items contained in documents, with each match's location and similarity."""
    return find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate and secret counts, secret spans and redacted text digest."""
    model = train_secret_model(generate_synthetic_findings(spark))
    spans = F.transform(
        "secrets", lambda secret: F.concat_ws(":", secret["start"], secret["end"])
    )
    return scan_secrets(_read_documents(spark, data_dir), model, path="source").select(
        "doc_id",
        F.col("candidate_count").cast("bigint").alias("n_candidates"),
        F.size("secrets").cast("bigint").alias("n_secrets"),
        F.array_join(spans, ",").alias("spans"),
        F.sha2("redacted", 256).alias("redacted_sha256"),
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings duplicated in the corpus.

    ``n_passage_bytes`` counts the document's bytes in duplicated passages of over 50 words.
    These passages are only reported; any part outside a 400-byte duplicate is kept.
    """
    docs = _read_documents(spark, data_dir)
    span_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    cleaned = remove_repeats(docs, min_bytes=400).select(
        "doc_id",
        "n_bytes",
        span_bytes.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    passages = find_repeated_passages(docs, min_words=51)
    passage_stats = passages.select("doc_id", span_bytes.alias("n_passage_bytes")).hint(
        "shuffle_hash"
    )
    return cleaned.join(passage_stats, "doc_id", "left").fillna(0, "n_passage_bytes")


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the four base kinds."""
    base_kinds = [recogniser.kind for recogniser in BASE_RECOGNISERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, training without the held-out labels."""
    docs = _read_documents(spark, data_dir)
    labels = training_labels(read_corpus_table(spark, data_dir, "labels"), "toxic")
    return _verdicts(
        score_toxicity(docs, train_toxicity_model(docs, labels)), TOXICITY_THRESHOLD
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after dropping lines that also occur in one with a smaller ID."""
    cleaned = drop_shared_lines(
        _read_documents(spark, data_dir), min_chars=10, min_docs=2
    )
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's whitened coordinates on the first four components, with fit statistics.

    ``deviation`` is the squared distance of the quantized vector from the mean of the ``n``
    distinct points, multiplied by ``n**2``. It is exact, or null on 64-bit overflow.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    model = fit_whitening(vectors, components=4, scale=256)
    count = F.lit(model.count).cast("decimal(18,0)")

    def scaled_residual(value: Column, total: Column) -> Column:
        return (F.zeroifnull(value).cast("decimal(19,0)") * count - total).try_cast(
            "bigint"
        )

    deviation = F.aggregate(
        F.zip_with(
            "point", nested_literal(model.sums, "array<decimal(38,0)>"), scaled_residual
        ),
        F.lit(0).cast("bigint"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    whitened = whiten(vectors, model).select(
        "vec_id", "whitened", deviation.alias("deviation")
    )
    return whitened.select(
        "*", F.posexplode("whitened").alias("place", "coordinate")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        count.cast("bigint").alias("n"),
        "deviation",
        F.col("coordinate").alias("whitened"),
        nested_literal(model.explained, "array<double>")[F.col("place")].alias(
            "explained"
        ),
        F.lit(model.identity_error).alias("identity_error"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top-scoring collocations of 2 to 5 words with 100+ occurrences.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right sides of its
    lowest-scoring split, and ``n`` is the language's total word count.
    """
    ranked = collocations(
        _read_documents(spark, data_dir), MiningConfig(min_count=100, max_words=5)
    )
    aliases = {"count": "a", "left_count": "l", "right_count": "r", "word_count": "n"}
    top_phrases = ranked.where(F.col("rank") <= TOP_PHRASE_LIMIT).withColumnsRenamed(
        aliases
    )
    return top_phrases.select("lang", "rank", "phrase", *aliases.values(), "score")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"))


def _verdicts(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
