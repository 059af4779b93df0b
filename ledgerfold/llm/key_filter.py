"""Key filter re-exports, and document joins that use the filter to avoid shuffling most of the text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerfold.operators.key_filter import (
    WORDS_SETTING,
    mostly_in,
    possibly_in,
    surely_not_in,
)
from ledgerfold.sources.scratch import materialize

__all__ = [
    "WORDS_SETTING",
    "mostly_in",
    "possibly_in",
    "surely_not_in",
    "with_texts",
    "without_documents",
]


def without_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``doc_id``. Most retained rows bypass the shuffle."""
    ids = materialize(
        excluded.select(col("doc_id").cast(docs.schema["doc_id"].dataType))
    )
    candidates = possibly_in(docs, ids, ["doc_id"])
    return surely_not_in(docs, ids, ["doc_id"]).union(
        candidates.join(ids, candidates["doc_id"] == ids["doc_id"], "anti")
    )


def with_texts(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join document ``text`` onto ``df`` by ``doc_id``. Note that ``df`` is evaluated twice."""
    return df.join(possibly_in(docs.select("doc_id", "text"), df, ["doc_id"]), "doc_id")
