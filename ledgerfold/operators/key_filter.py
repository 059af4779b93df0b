"""Bloom filtering to drop unmatched rows before a join shuffles them.

The filter is a blocked Bloom filter with one 64-bit word for every two keys, giving a false positive rate of about
1 in 500. Its size is capped by ``spark.ledgerfold.keyFilter.words`` (32 MB by default), so the broadcast is bounded
for any input. It has no false negatives. At 10 keys per word it still rejects 90% of unmatched rows. Above 50 it
would reject few, so it isn't built, and the join costs the same as it would without the filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    expr,
    get,
    isnotnull,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

WORDS_SETTING = "spark.ledgerfold.keyFilter.words"
DEFAULT_WORDS = 2**22
_MIN_WORDS = 2**14
_KEYS_PER_WORD = 2
_SATURATED_KEYS_PER_WORD = 10
_MAX_KEYS_PER_WORD = 50
# Pack multiple words into each row, since every broadcast row has several words of overhead.
_WORDS_PER_PAGE = 16


def possibly_in(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str], n_keys: int | None = None
) -> DataFrame:
    """Return the rows of ``df`` whose keys occur in ``build_df``, plus false positives. Key types must match.

    The filter is sized for ``n_keys``; if omitted, ``build_df`` is counted first.
    """
    return _probe(
        df, build_df, build_df.count() if n_keys is None else n_keys, keys, "semi"
    )


def mostly_in(df: DataFrame, build_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter like ``possibly_in``, adding an exact semi join to limit false positives if the filter is saturated."""
    n_keys = build_df.count()
    candidates = _probe(df, build_df, n_keys, keys, "semi")
    if n_keys <= _SATURATED_KEYS_PER_WORD * _get_max_words(df):
        return candidates
    return candidates.join(build_df, list(keys), "semi")


def surely_not_in(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str], n_keys: int | None = None
) -> DataFrame:
    """Return the rows of ``df`` that ``possibly_in`` rejects, given the same ``n_keys``."""
    return _probe(
        df, build_df, build_df.count() if n_keys is None else n_keys, keys, "anti"
    )


def mark_possibly_in(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame | None:
    """Add ``flag_col`` indicating whether ``possibly_in`` keeps each row. Return None if the filter is saturated."""
    n_keys = build_df.count()
    if n_keys > _SATURATED_KEYS_PER_WORD * _get_max_words(df):
        return None
    return _probe(df, build_df, n_keys, keys, "left").select(
        *df.columns, isnotnull("page").alias(flag_col)
    )


def _get_max_words(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(WORDS_SETTING, str(DEFAULT_WORDS)))


def _probe(
    df: DataFrame, build_df: DataFrame, n_keys: int, keys: Sequence[str], how: str
) -> DataFrame:
    max_words = _get_max_words(df)
    if n_keys > _MAX_KEYS_PER_WORD * max_words:
        return df if how == "semi" else df.limit(0)
    n_words = min(max(n_keys // _KEYS_PER_WORD, _MIN_WORDS), max_words)
    pages = _build_filter_pages(build_df, keys, n_words)
    page, slot, bitmask = _place(df, keys, n_words)
    all_bits_set = bitmask.bitwiseAND(bitwise_not(get(pages["words"], slot))) == 0
    return df.join(broadcast(pages), (page == pages["page"]) & all_bits_set, how)


def _build_filter_pages(
    build_df: DataFrame, keys: Sequence[str], n_words: int
) -> DataFrame:
    """Build the Bloom filter as one row per non-empty ``page``, with its ``words`` array."""
    positions = build_df.select(*_place(build_df, keys, n_words)).toDF(
        "page", "slot", "bits"
    )
    slot_masks = positions.groupBy("page", "slot").agg(bit_or("bits").alias("bits"))
    words = [
        expr(f"bit_or(IF(slot = {slot}, bits, 0))") for slot in range(_WORDS_PER_PAGE)
    ]
    # Repartition before packing, or every task would shuffle a nearly empty copy of every page.
    return (
        slot_masks.repartition("page").groupBy("page").agg(array(*words).alias("words"))
    )


def _place(
    df: DataFrame, keys: Sequence[str], n_words: int
) -> tuple[Column, Column, Column]:
    """Hash a row's keys to the page and slot of a filter word, and a three-bit mask within that word."""
    key_hash = xxhash64(*(df[key] for key in keys))
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (0, 6, 12)
    )
    word_index = shiftrightunsigned(key_hash, 18) % n_words
    page = call_function("div", word_index, lit(_WORDS_PER_PAGE))
    slot = (word_index % _WORDS_PER_PAGE).cast("int")
    return page, slot, first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
