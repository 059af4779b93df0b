"""Detect documents that contain benchmark passages, using a positional index of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
)

from ledgerfold.llm.corpus import deduplicate_by_id
from ledgerfold.llm.key_filter import without_documents
from ledgerfold.llm.positional_index import PositionalIndex, term_of, split_words
from ledgerfold.llm.spans import merge_spans
from ledgerfold.sources.scratch import materialize, materialize_alone, new_scratch_path

WINDOW_WORDS = 10


def find_overlaps(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``first_word``, ``n_words`` and ``distance`` for each benchmark n-gram match.

    ``benchmark`` has ``item_id`` and ``text``. An n-gram is any ``window`` consecutive words of an item. A shorter
    item yields one n-gram, and an item with no words or null text yields none. Rows with the same ``item_id``,
    including null, belong to the same item. ``slop`` allows proximity matches, as in ``PositionalIndex.find``.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    # Materialize so the optimizer doesn't re-tokenize the text for every n-gram.
    items = materialize(
        benchmark.select(
            "item_id", transform(split_words(col("text")), term_of).alias("terms")
        )
    )
    ngram_expr = f"transform(sequence(1, greatest(size(terms) - {window} + 1, 1)), at -> slice(terms, at, {window}))"
    ngrams = items.filter("size(terms) > 0").select(
        "item_id", explode(expr(ngram_expr)).alias("terms")
    )
    phrases = materialize(
        ngrams.select("terms")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    phrase_items = materialize(
        ngrams.join(phrases, "terms").select("phrase_id", "item_id").distinct()
    )
    matches = index.find(phrases, slop).join(phrase_items, "phrase_id")
    return matches.select("doc_id", "item_id", "first_word", "n_words", "distance")


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans``.

    ``spans`` holds the non-overlapping ranges of matched words, ``n_hit`` counts those words, and ``item_ids``
    lists the non-null ids of matched items in ascending order. Null text has no words. Rows with a null id are
    dropped, and the rest are deduplicated by id.
    """

    def compute_metrics() -> DataFrame:
        index = PositionalIndex.build(docs, new_scratch_path(docs.sparkSession))
        overlaps = materialize(find_overlaps(index, benchmark, window, slop))
        spans = sort_array(collect_list(struct("first_word", "n_words"))).alias("spans")
        hits = (
            merge_spans(overlaps)
            .groupBy("doc_id")
            .agg(F.sum("n_words").alias("n_hit"), spans)
        )
        items = overlaps.groupBy("doc_id").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
        return (
            index.lengths()
            .join(hits.join(items, "doc_id"), "doc_id", "left")
            .selectExpr(
                "doc_id",
                "n_words",
                "coalesce(n_hit, 0) AS n_hit",
                "coalesce(item_ids, array()) AS item_ids",
                "coalesce(spans, array()) AS spans",
            )
        )

    return materialize_alone(docs.sparkSession, compute_metrics)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return the unmodified rows of documents for which ``measure_contamination`` finds no matches."""
    docs = deduplicate_by_id(docs)

    def find_contaminated_ids() -> DataFrame:
        index = PositionalIndex.build(docs, new_scratch_path(docs.sparkSession))
        return find_overlaps(index, benchmark, window, slop).select("doc_id").distinct()

    return without_documents(
        docs, materialize_alone(docs.sparkSession, find_contaminated_ids)
    )
