"""Entry points that run each corpus operator with production settings, given a Spark session and corpus directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2, unhex

from ledgerfold.llm.corpus import read_corpus_table
from ledgerfold.llm.decontamination import measure_contamination
from ledgerfold.llm.mixing import ANY, Recipe, draw_mixture
from ledgerfold.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from ledgerfold.llm.quality import fit_quality, with_quality
from ledgerfold.llm.sharding import assign_shards, record_size
from ledgerfold.llm.substring_dedup import remove_repeats
from ledgerfold.llm.token_counts import with_token_counts
from ledgerfold.llm.token_store import TokenStore
from ledgerfold.llm.top_k import quantise, top_k_inner_products
from ledgerfold.llm.toxicity import fit_severity, with_severity
from ledgerfold.operators.joins import join_lookup
from ledgerfold.sources.scratch import materialize, new_scratch_path

SEVERITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7
CONTEXT_TOKENS = 4096
EOS_TOKEN_ID = 1
NUM_SHARDS = 40
MIXTURE = Recipe(
    domains={
        "web": [f"src{i}" for i in range(0, 10)],
        "news": [f"src{i}" for i in range(10, 16)],
        "books": [f"src{i}" for i in range(16, 20)],
    },
    weights={("web",): 5, ("news",): 3, ("books",): 2, (ANY, "en"): 3},
    share=0.8,
    max_epochs=2,
)


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity on the ``labels.toxic`` scale and flag toxic documents."""
    docs = _read_documents(spark, data_dir)
    model = fit_severity(docs, read_corpus_table(spark, data_dir, "labels"), "toxic")
    is_toxic = (col("severity") >= SEVERITY_THRESHOLD).alias("toxic")
    return with_severity(docs, model).select("doc_id", "severity", "grade", is_toxic)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 byte-balanced shards in id order, placing exact duplicates after their first occurrence."""
    texts = _read_documents(spark, data_dir).withColumn(
        "utf8", col("text").cast("binary")
    )
    doc_metadata = materialize(
        texts.select(
            "doc_id",
            record_size().alias("size"),
            coalesce(crc32("utf8"), lit(0)).alias("text_crc32"),
            unhex(sha2("utf8", 256)).alias("digest"),
        )
    )
    canonical_ids = materialize(
        doc_metadata.groupBy("digest").agg(F.min("doc_id").alias("first_copy"))
    )
    grouped = materialize(
        join_lookup(doc_metadata, canonical_ids, ["digest"]).drop("digest")
    )
    return assign_shards(
        grouped, NUM_SHARDS, size=col("size"), group=col("first_copy")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarize the matching benchmark items."""
    contamination = measure_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 25% holdout set."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality(
        docs,
        read_corpus_table(spark, data_dir, "labels").filter(~is_held_out()),
        "quality",
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return with_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store, then read it back and return each document's offset, length and checksum."""
    store = TokenStore(spark, output_dir or new_scratch_path(spark))
    store.write(
        _read_documents(spark, data_dir),
        _tokenizer(tokenizer_dir, "word_bpe_49k.json"),
        EOS_TOKEN_ID,
        by_word=True,
    )
    stored = store.read(packed=True)
    return stored.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 4096-token context window."""
    with_counts = with_token_counts(
        _read_documents(spark, data_dir),
        _tokenizer(tokenizer_dir, "piece_bpe_32k.model"),
    )
    n_bytes = "CAST(coalesce(octet_length(text), 0) AS BIGINT) AS n_bytes"
    return with_counts.selectExpr(
        "doc_id", n_bytes, "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    cleaned = remove_repeats(_read_documents(spark, data_dir).select("doc_id", "text"))
    return cleaned.withColumn("has_repeats", col("n_removed_words") > 0)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents according to ``MIXTURE`` and return one row per draw."""
    return draw_mixture(_read_documents(spark, data_dir), MIXTURE)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise embeddings in steps of 1/256 and return the top 5 inner products for each id divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), 256).alias("vector")
    )
    return top_k_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of four-word shingles."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=4, percent=80)
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set used to evaluate the quality model."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _tokenizer(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
