"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory with ``labels`` and ``benchmark``.
Every stage except the last returns rows of ``docs`` unmodified, including any extra columns. Empty input produces
empty output. Null and empty texts pass the three filters, but contribute no tokens to the mixture. From the second
stage on, rows with a null ``doc_id`` are dropped, and rows with the same ``doc_id`` count as one document until
mixing upsamples them.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from ledgerfold.llm.corpus import read_corpus_table
from ledgerfold.llm.decontamination import drop_contaminated
from ledgerfold.llm.mixing import mix_sources
from ledgerfold.llm.near_duplicates import drop_near_duplicates
from ledgerfold.llm.queries import MIXTURE, SEVERITY_THRESHOLD, NUM_SHARDS
from ledgerfold.llm.sharding import assign_shards, write_shards
from ledgerfold.llm.stage_results import StageCache
from ledgerfold.llm.toxicity import drop_toxic, fit_severity
from ledgerfold.session import build_session
from ledgerfold.sources.files import Folder
from ledgerfold.sources.scratch import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a severity model on the document labels and drop the documents it flags as toxic."""
    return drop_toxic(
        docs,
        fit_severity(docs, read_corpus_table(spark, sf_dir, "labels"), "toxic"),
        SEVERITY_THRESHOLD,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match the target mixture weights."""
    return mix_sources(docs, MIXTURE)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, ordering by hash so that every shard is representative of the mixture."""
    return assign_shards(docs, NUM_SHARDS, order=[xxhash64("doc_id"), "doc_id"])


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written as Parquet and read by the next.

    If ``output_dir`` is set, outputs are persisted there and a rerun on the same input files skips completed stages.
    """
    docs, *reference_tables = (
        read_corpus_table(spark, sf_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    cache = StageCache(
        spark, output_dir or new_scratch_path(spark), [docs, *reference_tables]
    )
    for name, stage in STAGES:
        docs = cache.get(name, partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Build training shards from a corpus. Rerun the same command to resume an interrupted run."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--data", required=True, help="the corpus folder")
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for each stage's result and for the shards",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    sharded_docs = run(spark, args.data, f"{args.output}/stages")
    if not Folder(spark, f"{args.output}/shards").exists():
        write_shards(sharded_docs, f"{args.output}/shards")


if __name__ == "__main__":
    main()
