"""Fuzzy matching of words within an edit distance of 1, without comparing all pairs.

Two such words share a pattern with a gap at the edit position: ``ab|d`` matches ``abcd`` and ``abxd`` by
deleting one character, and ``abd`` by deleting none. Using these patterns as join keys finds every pair, and
only matching words are joined, regardless of the length of any common prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import levenshtein, xxhash64

from ledgerfold.session import get_shuffle_partitions

# Hashing the text outside a block once per block avoids quadratic cost on long words.
_BLOCK_SIZE = 64


def within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return pairs of ``left_word`` and ``right_word`` whose Levenshtein distance, ``edits``, is 0 or 1.

    Each input is a single column of non-empty strings. An edit inserts, deletes or replaces one code point.
    """
    left_words = _with_id(left)
    right_words = _with_id(right)
    # The optimizer underestimates the exploded patterns from the word count and would broadcast them, hence the hint.
    candidate_ids = (
        _gap_patterns(left_words)
        .withColumnRenamed("id", "left_id")
        .join(
            _gap_patterns(right_words)
            .withColumnRenamed("id", "right_id")
            .hint("shuffle_merge"),
            "pattern",
        )
        .select("left_id", "right_id")
        .distinct()
    )
    pairs = candidate_ids.join(left_words.toDF("left_word", "left_id"), "left_id")
    pairs = pairs.join(right_words.toDF("right_word", "right_id"), "right_id")
    # Verify the edit distance to rule out rare hash collisions.
    edit_distance = levenshtein("left_word", "right_word", 1).alias("edits")
    return pairs.select("left_word", "right_word", edit_distance).filter("edits >= 0")


def _with_id(words: DataFrame) -> DataFrame:
    # An explicit partition count stops AQE from coalescing this small input, which explodes into many patterns.
    repartitioned = words.toDF("word").repartition(
        get_shuffle_partitions(words.sparkSession), "word"
    )
    return repartitioned.distinct().withColumn("id", xxhash64("word"))


def _gap_patterns(words: DataFrame) -> DataFrame:
    """Hash the text before and after each possible gap, so the pattern join shuffles no strings."""
    variants = words.selectExpr("*", "explode(array(0, 1)) AS cut")
    blocks = variants.selectExpr(
        "*", f"explode(sequence(0, length(word) - cut, {_BLOCK_SIZE})) AS start"
    ).selectExpr(
        "id",
        "cut",
        f"substring(word, start + 1, {_BLOCK_SIZE} + cut) AS block",
        f"xxhash64(left(word, start), substring(word, start + {_BLOCK_SIZE} + cut + 1)) AS outside",
    )
    gaps = blocks.selectExpr(
        "*",
        f"explode(sequence(0, least({_BLOCK_SIZE - 1}, length(block) - cut))) AS gap",
    )
    return gaps.selectExpr(
        "id",
        "xxhash64(outside, left(block, gap), substring(block, gap + cut + 1)) AS pattern",
    )
