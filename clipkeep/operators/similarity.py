"""Exact search for the name most similar to a query text, by trigram Jaccard similarity.

Names are indexed by prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). With trigrams ordered rarest first, two similar texts must share a prefix trigram,
and the number of trigrams remaining after it bounds their similarity. A 64-bit sketch of each trigram
set prunes most remaining pairs in a few instructions (Sandes et al., "Bitmap Filter", 2017).
Three optimisations avoid all-pairs comparisons within large groups of near-duplicates:

* Trigrams missing from the other side are dropped, and the resulting texts are deduplicated.
* Names with equal bounds for a trigram form an equivalence class. A query is first compared with one
  representative per class, and with the other members only if their bound exceeds its best so far.
* The join keys of frequent trigrams are salted to reduce skew.

Texts are shuffled as numeric ids, candidate pairs are aggregated as they are produced, and the task
count scales with the trigram count. Task memory therefore does not grow with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipkeep.functions.text import trigrams
from clipkeep.operators.joins import lookup_join
from clipkeep.session import checkpoint, get_parallelism, tasks_for

NAMES_PER_KEY = 1_024
GRAMS_PER_TASK = 500_000


def find_most_similar(
    queries: DataFrame, names: DataFrame, scope: Sequence[str], threshold: float
) -> DataFrame:
    """Return each distinct query ``text`` with the ``label`` and ``similarity`` of its best match.

    Both inputs have the ``scope`` columns and ``text``; ``names`` also has a non-null ``label``.
    Queries are omitted if no name in their scope has a similarity of at least ``threshold``.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    distinct_queries = queries.select(*scope, "text").distinct()
    return _SimilaritySearch(list(scope), threshold).run(distinct_queries, names)


@dataclass(frozen=True)
class _SimilaritySearch:
    """Top-1 similarity join that returns the scope columns, ``text``, ``label`` and ``similarity``."""

    scope: list[str]
    threshold: float

    def run(self, queries: DataFrame, names: DataFrame) -> DataFrame:
        texts = self._numbered(queries, names)
        gram_count = texts.agg(F.sum("size")).first()[0] or 0
        labels = texts.where("NOT is_query").select(
            F.col("number").alias("name"), "label"
        )
        query_texts = texts.where("is_query").select("number", *self.scope, "text")
        with tasks_for(texts.sparkSession, gram_count, GRAMS_PER_TASK):
            matches = lookup_join(self._best_names(texts), labels, ["name"]).join(
                query_texts, "number"
            )
            return checkpoint(
                matches.select(*self.scope, "text", "label", "similarity")
            )

    def _numbered(self, queries: DataFrame, names: DataFrame) -> DataFrame:
        """Union queries and names, adding ``grams`` and an id, ``number``, in label order."""
        columns = ("label", *self.scope, "text")
        combined = queries.unionByName(
            names.select(*columns).distinct(), allowMissingColumns=True
        )
        partitioned = combined.repartitionByRange(
            get_parallelism(combined.sparkSession), *columns
        )
        id_columns = {
            "number": F.monotonically_increasing_id(),
            "is_query": F.isnull("label"),
        }
        return checkpoint(
            _with_trigrams(partitioned.sortWithinPartitions(*columns)).withColumns(
                id_columns
            )
        )

    def _best_names(self, texts: DataFrame) -> DataFrame:
        """Return each query's ``number``, the id of its best ``name``, and their ``similarity``."""
        profiles = checkpoint(self._profiles(texts))
        query_profiles = profiles.where("is_query")
        searches = checkpoint(
            query_profiles.groupBy(*self._profile).agg(F.min("number").alias("search"))
        )
        index = self._index(profiles.where("NOT is_query"))
        classes = checkpoint(
            index.groupBy(*self._gram, "name_size", "name_left").agg(
                F.max(F.struct("name", "name_grams", "name_sketch")).alias("one"),
                F.count("*").alias("names"),
            )
        )
        first_pass = checkpoint(self._search_classes(searches, classes))
        second_pass = self._search_names(
            searches.join(first_pass, "search", "left"), classes, index
        )
        best_matches = (
            first_pass.union(second_pass)
            .groupBy("search")
            .agg(F.max("best").alias("best"))
        )
        results = searches.join(best_matches, "search")
        return lookup_join(query_profiles, results, self._profile).select(
            "number", "best.*"
        )

    @property
    def _profile(self) -> list[str]:
        return [*self.scope, "size", "grams", "holders"]

    @property
    def _gram(self) -> list[str]:
        return ["gram", *self.scope]

    def _profiles(self, texts: DataFrame) -> DataFrame:
        """Return each text's ``size`` and its ``grams`` that occur in both queries and names.

        Trigrams are sorted rarest first by ``holders``, the number of names that contain them.
        """
        text_columns = ("number", *self.scope, "is_query", "size")
        # Co-locate the texts of each scope so that most trigrams are counted before the shuffle.
        partitioned = texts.select(*text_columns, "grams").repartitionByRange(
            *self.scope, "number"
        )
        grams = checkpoint(partitioned).select(
            *text_columns, F.explode("grams").alias("gram")
        )
        name_count = F.count_if(~F.col("is_query"))
        shared_grams = (
            grams.groupBy(*self._gram)
            .agg(name_count.alias("holders"), F.bool_or("is_query").alias("is_asked"))
            .where(F.col("is_asked") & (F.col("holders") > 0))
        )
        rarest_first = F.sort_array(F.collect_list(F.struct("holders", "gram")))
        return (
            lookup_join(grams, shared_grams, self._gram)
            .groupBy(*text_columns)
            .agg(
                rarest_first["gram"].alias("grams"),
                rarest_first["holders"].alias("holders"),
            )
            .where(F.size("grams") / F.col("size") >= self.threshold)
        )

    def _prefixes(self, profiles: DataFrame) -> DataFrame:
        """Return one row per prefix ``gram``, where enough are ``left`` to reach the threshold."""
        position = F.col("position")
        return (
            _with_sketch(profiles)
            .select("*", F.posexplode("grams").alias("position", "gram"))
            .withColumn("left", F.size("grams") - position)
            .withColumn("lanes", F.ceil(F.col("holders")[position] / NAMES_PER_KEY))
            .where(F.col("left") / F.col("size") >= self.threshold)
        )

    def _index(self, names: DataFrame) -> DataFrame:
        distinct_names = names.groupBy(*self._profile).agg(
            F.max("number").alias("name")
        )
        entries = self._prefixes(distinct_names).withColumns(
            {"lane": F.pmod(F.xxhash64("name"), "lanes"), "name_left": F.col("left")}
        )
        return _select_as_names(entries, [*self._gram, "lane", "name_left"])

    def _search_classes(self, searches: DataFrame, classes: DataFrame) -> DataFrame:
        pairs = lookup_join(
            self._prefixes(searches), classes.select("*", "one.*"), self._gram
        )
        candidates = pairs.where(
            _similarity_upper_bound(F.col("name_size"), F.col("name_left"))
            >= self.threshold
        )
        return self._best(candidates, F.lit(self.threshold))

    def _search_names(
        self, searches: DataFrame, classes: DataFrame, index: DataFrame
    ) -> DataFrame:
        best_similarity = F.col("best.similarity")

        def could_improve(name_size: Column, name_left: Column) -> Column:
            bound = _similarity_upper_bound(name_size, name_left)
            return F.coalesce(bound > best_similarity, bound >= self.threshold)

        remaining_classes = (
            classes.where(F.col("names") > 1)
            .groupBy(*self._gram)
            .agg(F.collect_list(F.struct("name_size", "name_left")).alias("unread"))
        )
        probes = (
            lookup_join(self._prefixes(searches), remaining_classes, self._gram)
            .where(
                F.exists(
                    "unread",
                    lambda entry: could_improve(entry.name_size, entry.name_left),
                )
            )
            .withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
        )
        pairs = probes.join(index.hint("merge"), [*self._gram, "lane"])
        candidates = pairs.where(could_improve(F.col("name_size"), F.col("name_left")))
        return self._best(
            candidates, F.coalesce(best_similarity, F.lit(self.threshold))
        )

    def _best(self, pairs: DataFrame, min_similarity: Column) -> DataFrame:
        """Return the ``best`` name per ``search``, pruning pairs bounded below ``min_similarity``."""
        # Each bit in which the sketches differ implies a trigram that only one side has.
        hamming_distance = F.bit_count(F.col("sketch").bitwiseXOR(F.col("name_sketch")))
        max_overlap = (F.size("grams") + F.size("name_grams") - hamming_distance) / 2
        overlap = F.size(F.array_intersect("grams", "name_grams"))
        name_size = F.col("name_size")
        # Aggregate in two steps: a numeric max uses hash aggregation, a struct max would sort all pairs.
        return (
            pairs.where(_jaccard_similarity(max_overlap, name_size) >= min_similarity)
            .groupBy(
                "search", _jaccard_similarity(overlap, name_size).alias("similarity")
            )
            .agg(F.max("name").alias("name"))
            .groupBy("search")
            .agg(F.max(F.struct("similarity", "name")).alias("best"))
            .where(F.col("best.similarity") >= self.threshold)
        )


def _with_trigrams(texts: DataFrame) -> DataFrame:
    # Keep these columns non-nullable, or Spark would recompute them for a null check before a join.
    grams = F.transform(
        trigrams(F.coalesce("text", F.lit(""))), lambda gram: F.xxhash64(gram)
    )
    return texts.withColumn("grams", grams).withColumn("size", F.size("grams"))


def _with_sketch(texts: DataFrame) -> DataFrame:
    sketch_expr = (
        "aggregate(grams, 0L, (bits, gram) -> bits | shiftleft(1L, int(gram & 63)))"
    )
    return texts.withColumn("sketch", F.coalesce(F.expr(sketch_expr), F.lit(0)))


def _select_as_names(texts: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    renamed = (
        F.col(column).alias(f"name_{column}") for column in ("size", "grams", "sketch")
    )
    return texts.select(*keep_columns, "name", *renamed)


def _jaccard_similarity(overlap: Column, name_size: Column) -> Column:
    return F.try_divide(overlap, F.col("size") + name_size - overlap)


def _similarity_upper_bound(name_size: Column, name_left: Column) -> Column:
    """Return the maximum similarity of a query and a name if this is their first shared trigram."""
    return _jaccard_similarity(F.least("left", name_left), name_size)
