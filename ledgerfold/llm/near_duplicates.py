"""Near-duplicate detection using one-permutation MinHash, LSH banding and star-topology comparisons."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull

from ledgerfold.llm import ragged
from ledgerfold.llm.clustering import SHINGLE_SET_SCHEMA, find_similarity_components
from ledgerfold.llm.corpus import select_id_and_text, deduplicate_by_id
from ledgerfold.llm.key_filter import mostly_in, without_documents
from ledgerfold.llm.minhash import SIGNATURE_SCHEMA, Banding, one_permutation_signatures
from ledgerfold.llm.tasks import Columns, map_texts
from ledgerfold.llm.words import Words
from ledgerfold.sources.scratch import materialize, materialize_alone


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two documents are near duplicates.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Each document is represented by its set of distinct
    shingles as 64-bit hashes. A document with fewer than ``shingle_words`` words yields a single shingle. A document
    with no words or a null text has an empty set and never matches.

    Attributes:
        shingle_words: Number of words per shingle.
        percent: Minimum Jaccard similarity of the full shingle sets, as a percentage.
        miss_rate: Acceptable probability that a pair exactly at ``percent`` shares no LSH bucket. The false negative
            rate drops steeply above that threshold.
        max_bands: Maximum number of LSH bands. More bands allow more rows per band, which reduces false positives.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 5e-6
    max_bands: int = 32


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the document with that id. Rows
    with a null id are dropped, and the rest are deduplicated by id.
    """
    return materialize_alone(
        docs.sparkSession,
        lambda: _assign_components(
            deduplicate_by_id(select_id_and_text(docs)), similarity
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the original rows of the documents that ``find_near_duplicates`` flags as ``kept``."""
    docs = deduplicate_by_id(docs)
    components = materialize_alone(
        docs.sparkSession,
        lambda: _assign_components(select_id_and_text(docs), similarity),
    )
    return without_documents(docs, components.filter("NOT kept"))


def _assign_components(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    banding = Banding.tuned(
        similarity.percent, similarity.miss_rate, similarity.max_bands
    )

    def compute_shingle_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = Words(batch["text"])
        return words.shingle_sets(
            words.offsets[:-1], words.counts, similarity.shingle_words
        )

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        sets = compute_shingle_sets(batch)
        return [
            batch["doc_id"],
            *banding.columns(*sets, one_permutation_signatures(*sets, banding.width)),
        ]

    def build_shingle_columns(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = compute_shingle_sets(batch)
        return [batch["doc_id"], ragged.as_lists(shingles.view(np.int64), offsets)]

    def load_shingle_sets(nodes: DataFrame) -> DataFrame:
        # Shingle sets are larger than their texts, so recompute them for the few LSH candidates instead of storing them.
        candidate_ids = materialize(nodes.selectExpr("node AS doc_id"))
        return map_texts(
            mostly_in(texts, candidate_ids, ["doc_id"]),
            build_shingle_columns,
            SHINGLE_SET_SCHEMA,
        )

    signatures = materialize(
        map_texts(texts, compute_signatures, f"node BIGINT, {SIGNATURE_SCHEMA}")
    )
    labels = find_similarity_components(
        signatures, load_shingle_sets, similarity.percent
    )
    return signatures.join(labels, "node", "left").select(
        col("node").alias("doc_id"),
        col("size").alias("n_shingles"),
        coalesce("component", "node").alias("component_id"),
        isnull("component").alias("kept"),
    )
