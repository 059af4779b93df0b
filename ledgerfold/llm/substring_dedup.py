"""Substring deduplication: remove passages that already occur in an earlier document."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    when,
)

from ledgerfold.llm.corpus import select_id_and_text, deduplicate_by_id
from ledgerfold.llm.key_filter import possibly_in, surely_not_in
from ledgerfold.llm.near_duplicates import SimilarityConfig
from ledgerfold.llm.repeated_paragraphs import find_repeated_paragraphs
from ledgerfold.llm.repeated_runs import find_repeated_runs
from ledgerfold.llm.spans import merge_spans
from ledgerfold.llm.tasks import PIECE_BYTES, in_pieces
from ledgerfold.llm.words import Words
from ledgerfold.sources.scratch import materialize_alone

PARAGRAPH_SIMILARITY = SimilarityConfig(miss_rate=0.01, max_bands=12)
_SPANS_TYPE = "ARRAY<STRUCT<first_word: BIGINT, n_words: BIGINT>>"


def find_repeats(
    docs_df: DataFrame,
    min_words: int = 50,
    similarity: SimilarityConfig = PARAGRAPH_SIMILARITY,
) -> DataFrame:
    """Return ``doc_id``, ``first_word`` (0-based) and ``n_words`` of disjoint spans duplicating an earlier document.

    An earlier document is one with a smaller id. Spans combine adjacent paragraphs that each belong to a near-duplicate
    cluster and total at least ``min_words`` words (``find_repeated_paragraphs``) with exact matches of at least that
    length (``find_repeated_runs``). Shorter duplicates, such as a standalone licence line, and duplicates within a
    single document are ignored. Null and empty texts have no spans. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    return _find_repeated_spans(
        deduplicate_by_id(select_id_and_text(docs_df)), min_words, similarity
    )


def remove_repeats(
    docs_df: DataFrame,
    min_words: int = 50,
    similarity: SimilarityConfig = PARAGRAPH_SIMILARITY,
) -> DataFrame:
    """Remove the spans detected by ``find_repeats`` from each document's ``text``.

    Adds ``removed_spans`` and ``n_removed_words``. Whitespace is kept from whichever side of a span has more line
    breaks. Fully duplicated texts become empty, and texts without spans, including nulls, are returned unchanged.
    """
    docs_df = deduplicate_by_id(docs_df)
    spans_df = _find_repeated_spans(select_id_and_text(docs_df), min_words, similarity)
    doc_spans_df = spans_df.groupBy("doc_id").agg(
        sort_array(collect_list(struct("first_word", "n_words"))).alias("spans"),
        F.sum("n_words").alias("words"),
    )
    packed_df = docs_df.select(
        col("doc_id").cast("bigint"),
        "text",
        struct(docs_df.drop("text")["*"]).alias("rest"),
    )
    candidates_df = possibly_in(packed_df, spans_df, ["doc_id"]).join(
        doc_spans_df, "doc_id", "left"
    )
    cleaned_text = arrow_udf(_remove_spans, "string")(
        when(isnotnull("spans"), make_valid_utf8("text")), "spans"
    )
    cleaned_df = candidates_df.withColumn(
        "text", coalesce(cleaned_text, "text")
    ).unionByName(
        surely_not_in(packed_df, spans_df, ["doc_id"]), allowMissingColumns=True
    )
    result_cols = {
        "text": col("text"),
        "removed_spans": coalesce("spans", array().cast(_SPANS_TYPE)),
        "n_removed_words": coalesce("words", lit(0)),
    }
    input_cols = {
        name.lower() if name.lower() in result_cols else name: col("rest")[name]
        for name in docs_df.columns
    }
    return cleaned_df.select(
        *(column.alias(name) for name, column in {**input_cols, **result_cols}.items())
    )


def _find_repeated_spans(
    texts: DataFrame, min_words: int, similarity: SimilarityConfig
) -> DataFrame:
    if min_words < 1:
        raise ValueError("a repeat has at least one word")
    spark = texts.sparkSession
    paragraph_spans_df = materialize_alone(
        spark, lambda: find_repeated_paragraphs(texts, min_words, similarity)
    )
    return materialize_alone(
        spark,
        lambda: merge_spans(
            paragraph_spans_df.unionByName(find_repeated_runs(texts, min_words))
        ),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text with its spans removed, or null if it has none. Spans must be sorted and disjoint."""
    results = []
    for batch in in_pieces(
        [pa.record_batch({"text": texts, "spans": spans})], PIECE_BYTES
    ):
        words = Words(batch["text"])
        for text_index, doc_spans in enumerate(batch["spans"].to_pylist()):
            results.append(
                b"".join(_iter_retained_chunks(words, text_index, doc_spans))
                if doc_spans
                else None
            )
    return pa.array(results, pa.binary()).cast(pa.string())


def _iter_retained_chunks(
    words: Words, text_index: int, spans: list[dict]
) -> Iterator[bytes]:
    pos = words.text_starts[text_index]
    text_end = words.text_starts[text_index + 1] - 1
    for span in spans:
        start_word = words.offsets[text_index] + span["first_word"]
        end_word = start_word + span["n_words"]
        is_prefix = start_word == words.offsets[text_index]
        is_suffix = end_word == words.offsets[text_index + 1]
        cut_start = pos if is_prefix else words.ends[start_word - 1]
        cut_end = text_end if is_suffix else words.starts[end_word]
        yield words.data[pos:cut_start]
        if not (is_prefix or is_suffix):
            separators = (
                words.data[cut_start : words.starts[start_word]],
                words.data[words.ends[end_word - 1] : cut_end],
            )
            yield max(separators, key=lambda separator: separator.count(b"\n"))
        pos = cut_end
    yield words.data[pos:text_end]
