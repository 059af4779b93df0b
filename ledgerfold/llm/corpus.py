"""Read corpus tables, deduplicate documents by id and sample training data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from ledgerfold.sources.files import escape_glob
from ledgerfold.sources.scratch import materialize

_HASH_RANGE = 2**40


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``content_col`` for each id.

    Full rows are shuffled only if a scan of the ids finds duplicates.
    """
    valid_df = df.filter(isnotnull(id_col))
    if valid_df.groupBy(id_col).count().filter("count > 1").isEmpty():
        return valid_df
    max_row = max_by("row", struct(col("row")[content_col], to_json("row")))
    struct_df = valid_df.select(id_col, struct("*").alias("row"))
    return struct_df.groupBy(id_col).agg(max_row.alias("row")).select("row.*")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` as a string."""
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "CAST(text AS STRING) AS text"
    )


@dataclass(frozen=True)
class SampleLimit:
    """The maximum number of labelled documents and total text bytes in a training sample."""

    rows: int
    text_bytes: int
    seed: int = 0


def training_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: SampleLimit
) -> DataFrame:
    """Sample ``doc_id``, full ``text`` and ``label`` from labelled documents by seeded id hash, up to ``limit``.

    Null labels are ignored, and a document with multiple labels gets the maximum.
    """
    texts = deduplicate_by_id(select_id_and_text(docs))
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(label_col).cast("double").alias("label"))
        .dropna()
    )
    id_hash = pmod(xxhash64("doc_id", lit(limit.seed)), lit(_HASH_RANGE)).alias("draw")
    labelled = materialize(
        texts.select("doc_id", id_hash, octet_length("text").alias("size")).join(
            doc_labels, "doc_id"
        )
    )

    # Pre-filter by hash so the single task that computes the global top N doesn't read every partition's top N.
    fraction = (2 * limit.rows + 100) / max(labelled.count(), 1)
    candidates = (
        labelled.filter(col("draw") < fraction * _HASH_RANGE)
        .orderBy("draw", "doc_id")
        .limit(limit.rows)
    )
    cumulative_bytes = F.sum(coalesce("size", lit(0))).over(
        Window.orderBy("draw", "doc_id")
    )
    sampled = candidates.withColumn("size", cumulative_bytes).filter(
        col("size") <= limit.text_bytes
    )
    return texts.join(
        broadcast(materialize(sampled.select("doc_id", "label"))), "doc_id"
    )
