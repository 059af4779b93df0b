"""Detect near duplicates of paragraphs from earlier documents using MinHash LSH."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    monotonically_increasing_id,
    struct,
)

from ledgerfold.llm import ragged
from ledgerfold.llm.clustering import SHINGLE_SET_SCHEMA, find_similarity_components
from ledgerfold.llm.key_filter import possibly_in, with_texts
from ledgerfold.llm.minhash import SIGNATURE_SCHEMA, Banding, permutation_signatures
from ledgerfold.llm.near_duplicates import SimilarityConfig
from ledgerfold.llm.spans import merge_spans
from ledgerfold.llm.tasks import Columns, map_texts
from ledgerfold.llm.words import Words
from ledgerfold.sources.scratch import materialize


def find_repeated_paragraphs(
    texts: DataFrame, min_words: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id``, ``first_word`` and ``n_words`` for each span of duplicate paragraphs to remove.

    A paragraph is a line with at least one word. Two paragraphs match if they share an LSH bucket and their full
    shingle sets meet the similarity threshold. In each connected component, paragraphs from the document with the
    smallest id are kept and the rest are duplicates. Adjacent duplicates are merged into spans, and only spans of at
    least ``min_words`` words are returned. ``texts`` must have a unique ``doc_id`` and a ``text`` column.
    """
    banding = Banding.tuned(
        similarity.percent, similarity.miss_rate, similarity.max_bands
    )

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"])
        line_ends = np.searchsorted(
            words.starts,
            np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n")),
        )
        lengths = np.diff(line_ends, prepend=0)
        starts = (line_ends - lengths)[lengths > 0]
        lengths = lengths[lengths > 0]
        text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
        sets = words.shingle_sets(starts, lengths, similarity.shingle_words)
        signature = banding.columns(*sets, permutation_signatures(*sets, banding.width))
        return [
            batch["doc_id"].take(text_indices),
            starts - words.offsets[text_indices],
            lengths,
            *signature,
        ]

    def build_shingle_columns(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"])
        nodes, first_words, lengths = batch["wanted"].flatten().flatten()
        starts = (
            np.repeat(words.offsets[:-1], pc.list_value_length(batch["wanted"]))
            + first_words.to_numpy()
        )
        shingles, offsets = words.shingle_sets(
            starts, lengths.to_numpy(), similarity.shingle_words
        )
        return [nodes, ragged.as_lists(shingles.view(np.int64), offsets)]

    signatures = map_texts(
        texts,
        compute_signatures,
        f"doc_id BIGINT, first_word BIGINT, n_words BIGINT, {SIGNATURE_SCHEMA}",
    )
    paragraphs = materialize(
        signatures.withColumn("node", monotonically_increasing_id())
    )

    def join_paragraphs(nodes: DataFrame) -> DataFrame:
        nodes = materialize(nodes)
        return possibly_in(paragraphs, nodes, ["node"]).join(nodes, "node")

    def load_shingle_sets(nodes: DataFrame) -> DataFrame:
        candidate_spans = collect_list(struct("node", "first_word", "n_words")).alias(
            "wanted"
        )
        spans_by_doc = materialize(
            join_paragraphs(nodes).groupBy("doc_id").agg(candidate_spans)
        )
        return map_texts(
            with_texts(spans_by_doc, texts), build_shingle_columns, SHINGLE_SET_SCHEMA
        )

    labels = find_similarity_components(
        paragraphs, load_shingle_sets, similarity.percent
    )
    with_roots = labels.select(
        explode(array("node", "component")).alias("node"), "component"
    ).distinct()
    clustered = materialize(
        join_paragraphs(with_roots).select(
            "doc_id", "first_word", "n_words", "component"
        )
    )
    canonical_ids = materialize(
        clustered.groupBy("component").agg(F.min("doc_id").alias("kept_in"))
    )
    duplicates = clustered.join(canonical_ids, "component").filter("doc_id != kept_in")
    return merge_spans(duplicates).filter(col("n_words") >= min_words)
