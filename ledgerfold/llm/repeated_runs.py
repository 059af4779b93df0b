"""Exact detection of word sequences that also occur in an earlier document, regardless of paragraph boundaries.

Paragraph-level matching misses passages embedded in a longer paragraph or split across short ones. This module finds
exactly the windows of ``min_words`` words that also occur in an earlier document, without shuffling every window.

A window's anchor is the minimum hash of its half-length subwindows (Schleimer, Wilkerson and Aiken, "Winnowing",
2003), so identical windows have the same anchor. Consecutive windows with the same anchor are grouped into a span, and
only spans are shuffled. A span whose anchor occurs in no other document contains no duplicates, while a span identical
to an earlier one is a full duplicate. Only the remaining spans, at the boundaries of shared passages, are compared
window by window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, posexplode

from ledgerfold.llm import ragged
from ledgerfold.llm.corpus import select_id_and_text
from ledgerfold.llm.key_filter import mostly_in, possibly_in
from ledgerfold.llm.tasks import Columns, map_texts
from ledgerfold.llm.words import Words
from ledgerfold.sources.scratch import materialize, materialize_alone

_SPAN_SCHEMA = "doc_id BIGINT, first_word BIGINT, n_words BIGINT, content BIGINT"


def find_repeated_runs(texts_df: DataFrame, min_words: int) -> DataFrame:
    """Return ``doc_id``, ``first_word`` and ``n_words`` of possibly overlapping spans covering all duplicate windows.

    ``texts_df`` must have a unique ``doc_id`` and a ``text`` column.
    """

    def compute_spans(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"])
        text_indices, starts, lengths, content_hashes, anchors = _extract_spans(
            words, min_words
        )
        return [
            batch["doc_id"].take(text_indices),
            starts - words.offsets[text_indices],
            lengths,
            content_hashes,
            anchors,
        ]

    def compute_window_hashes(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"])
        text_indices, starts, lengths, content_hashes, _ = _extract_spans(
            words, min_words
        )
        window_counts = lengths - min_words + 1
        hashes = words.run_hashes(
            ragged.concat_ranges(starts, window_counts), min_words
        ).view(np.int64)
        window_hashes = ragged.as_lists(
            hashes, ragged.lengths_to_offsets(window_counts)
        )
        return [
            batch["doc_id"].take(text_indices),
            starts - words.offsets[text_indices],
            lengths,
            content_hashes,
            window_hashes,
        ]

    def find_candidate_spans() -> DataFrame:
        spans_df = materialize(
            map_texts(texts_df, compute_spans, f"{_SPAN_SCHEMA}, anchor BIGINT")
        )
        return _filter_shared_keys(spans_df, "anchor", "doc_id")

    candidates_df = materialize_alone(texts_df.sparkSession, find_candidate_spans)
    first_seen_df = materialize(
        candidates_df.groupBy("anchor", "content").agg(F.min("doc_id").alias("doc_id"))
    )
    full_matches_df = candidates_df.join(first_seen_df, ["content", "doc_id"], "anti")

    # Avoid shuffling the texts: recompute their spans map-side and keep only the boundary spans.
    boundary_df = materialize(
        _filter_shared_keys(first_seen_df, "anchor", "content").select(
            "content", "doc_id"
        )
    )
    boundary_docs_df = mostly_in(
        select_id_and_text(texts_df),
        materialize(boundary_df.select("doc_id").distinct()),
        ["doc_id"],
    )
    hashed_df = map_texts(
        boundary_docs_df,
        compute_window_hashes,
        f"{_SPAN_SCHEMA}, windows ARRAY<BIGINT>",
    )
    exploded_df = mostly_in(hashed_df, boundary_df, ["content", "doc_id"]).select(
        "doc_id", "first_word", posexplode("windows")
    )
    windows_df = materialize(
        exploded_df.selectExpr(
            "doc_id", "first_word + pos AS first_word", "col AS content"
        )
    )
    partial_matches_df = (
        _filter_shared_keys(windows_df, "content", "doc_id")
        .filter("doc_id > lowest")
        .withColumn("n_words", lit(min_words))
    )

    span_cols = ("doc_id", "first_word", "n_words")
    return full_matches_df.select(*span_cols).union(
        partial_matches_df.select(*span_cols)
    )


def _filter_shared_keys(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Keep rows whose ``key_col`` has multiple distinct ``value_col`` values, adding their minimum as ``lowest``.

    ``df`` should already be materialized.
    """
    min_max_df = df.groupBy(key_col).agg(
        F.min(value_col).alias("lowest"), F.max(value_col).alias("highest")
    )
    shared_keys_df = materialize(min_max_df.filter("lowest < highest").drop("highest"))
    return possibly_in(df, shared_keys_df, [key_col]).join(shared_keys_df, key_col)


def _extract_spans(words: Words, window_size: int) -> tuple[np.ndarray, ...]:
    """Return each span's text index, start position across all ``words``, length, content hash and anchor."""
    subwindow_size = (window_size + 1) // 2
    min_hashes = words.run_hashes(
        np.arange(max(len(words.starts) - subwindow_size + 1, 0)), subwindow_size
    )
    n_covered = 1
    while step := min(n_covered, window_size - subwindow_size + 1 - n_covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered += step

    window_counts = np.maximum(words.counts - window_size + 1, 0)
    window_starts = ragged.concat_ranges(words.offsets[:-1], window_counts)
    run_starts = ragged.run_starts(
        min_hashes[window_starts], ragged.lengths_to_offsets(window_counts)
    )
    starts = window_starts[run_starts]
    lengths = np.diff(run_starts, append=len(window_starts)) + window_size - 1
    text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    return (
        text_indices,
        starts,
        lengths,
        words.run_hashes(starts, lengths).view(np.int64),
        min_hashes[starts].view(np.int64),
    )
