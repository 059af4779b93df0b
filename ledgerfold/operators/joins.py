"""Null-safe equi-joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
)

from ledgerfold.operators.skew import fits_broadcast, estimate_salt_buckets

_LOOKUP_JOINS = ("inner", "left", "semi", "anti")


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but match null keys and preserve the column order of ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), expr(condition), how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    taken_from: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table using ``join_on``.

    A lookup within the broadcast threshold is broadcast, so the facts aren't shuffled. With a larger one,
    each hot key is salted across as many tasks as it needs, and only that key's lookup rows are replicated.
    Detecting hot keys evaluates ``facts`` once more, so it should be cheap to compute. If it isn't, pass its
    source table as ``taken_from`` to use that table's hot keys instead.
    """
    if how not in _LOOKUP_JOINS:
        raise ValueError(f"how must be one of {_LOOKUP_JOINS}, not {how!r}")
    salt_buckets = (
        None
        if fits_broadcast(lookup)
        else estimate_salt_buckets(facts if taken_from is None else taken_from, keys)
    )
    if salt_buckets is None:
        return join_on(facts, lookup, keys, how)
    # Salt by partition id: it is stable across task retries and, unlike a hash, can separate identical rows.
    salted_facts = facts.withColumn("_salt", spark_partition_id() % salt_buckets)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), salt_buckets - 1))
    )
    return join_on(salted_facts, replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def join_outer(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return the full outer join of any number of tables; a table's columns are null where it lacks the key."""
    return reduce(lambda left, right: join_on(left, right, keys, "full"), tables)
