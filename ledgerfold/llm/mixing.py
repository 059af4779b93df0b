"""Mix sources to target weights by allocating a token budget over a domain, language and source hierarchy."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ledgerfold.llm.corpus import deduplicate_by_id
from ledgerfold.llm.prefix_sums import prefix_sums
from ledgerfold.llm.tasks import map_text_column
from ledgerfold.llm.words import Words
from ledgerfold.operators.joins import join_lookup, join_on
from ledgerfold.sources.scratch import materialize, materialize_alone

LEVELS = ("domain", "lang", "source")
ANY = "*"


@dataclass(frozen=True)
class Recipe:
    """Target composition and size of a data mixture.

    Attributes:
        weights: Each node's weight relative to its siblings, keyed by path: ``("web",)``, ``("web", "en")`` or
            ``("web", "en", "news")``. ``ANY`` is a wildcard, and the path with the fewest wildcards takes
            precedence. Unmatched nodes default to 1, and a weight of 0 excludes a node.
        domains: The sources in each domain. Unlisted sources belong to ``other_domain``.
        tokens: Total token budget. Defaults to ``share`` times the corpus token count.
        max_epochs: Maximum number of passes over a source.
        seed: Seed for the document order within each epoch.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)
    other_domain: str = "other"
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        values = [*self.weights.values(), self.tokens or 0, self.share, self.max_epochs]
        if not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "weights, tokens, share and max_epochs must be finite and not negative"
            )
        if not all(
            isinstance(path, tuple) and 1 <= len(path) <= len(LEVELS)
            for path in self.weights
        ):
            raise ValueError(f"a weight's path is a tuple that follows {LEVELS}")

    def domain(self) -> Column:
        """Return a column that maps each row's ``source`` to its domain."""
        cases = [
            when(col("source").isin(*sources), name)
            for name, sources in self.domains.items()
            if sources
        ]
        return coalesce(*cases, lit(self.other_domain))

    def weight(self, depth: int) -> Column:
        """Return the weight of the node identified by each row's first ``depth`` levels."""
        weight = lit(1.0)
        for path in sorted(
            (path for path in self.weights if len(path) == depth),
            key=lambda path: -path.count(ANY),
        ):
            matches = lit(True)
            for level, name in zip(LEVELS, path):
                matches &= lit(name == ANY) | col(level).eqNullSafe(name)
            weight = when(matches, float(self.weights[path])).otherwise(weight)
        return weight


def mix_sources(
    docs: DataFrame, recipe: Recipe, tokens: Column | None = None
) -> DataFrame:
    """Return the rows of ``docs``, each repeated as many times as ``draw_mixture`` samples it.

    Each leaf's last draw acts as a cutoff in its sort order, which avoids joining the texts by id.
    """
    docs = deduplicate_by_id(docs)
    sort_key = struct("epoch", _epoch_sort_key(recipe).alias("turn"), "doc_id")
    last_draws = materialize_alone(
        docs.sparkSession,
        lambda: _build_draws(docs, recipe, tokens)
        .groupBy(*LEVELS)
        .agg(F.max(sort_key).alias("last_draw")),
    )
    eligible_docs = docs.filter(
        col("text").rlike(r"\S") if tokens is None else tokens.cast("bigint") > 0
    )
    packed = eligible_docs.select(
        struct("*").alias("row"),
        "doc_id",
        recipe.domain().alias("domain"),
        "lang",
        "source",
    )
    candidates = join_lookup(packed, last_draws, LEVELS, "inner")
    epochs = explode(expr("sequence(0, last_draw.epoch)"))
    return (
        candidates.withColumn("epoch", epochs)
        .filter(sort_key <= col("last_draw"))
        .select("row.*")
    )


def draw_mixture(
    docs: DataFrame, recipe: Recipe, tokens: Column | None = None
) -> DataFrame:
    """Sample documents according to ``recipe`` and return one row per draw.

    The output columns are ``doc_id``, the ``LEVELS``, ``epoch``, ``n_tokens``, ``token_offset`` and ``leaf_budget``.

    The documents of each leaf in the hierarchy are reordered every epoch by a hash of the seed, epoch and id. The
    sample is the shortest prefix of that sequence that reaches the leaf's budget, so a larger budget only adds draws,
    and sampling within an epoch is without replacement. A large leaf's running total is computed across many tasks.

    ``tokens`` is the document length and defaults to the whitespace-delimited word count. Documents with a null or
    non-positive length are never sampled. A null language or source is treated as a regular node.
    """
    return materialize_alone(
        docs.sparkSession, lambda: _build_draws(deduplicate_by_id(docs), recipe, tokens)
    )


def allocate_budgets(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Add a ``budget`` column to ``leaves``, which must have the ``LEVELS`` and ``supply`` (tokens per epoch).

    Each node's budget is split among its children by weight, capped at the capacity of each child's subtree. A
    source's shortfall is reallocated to its siblings first. Only when they are exhausted does it go to other languages,
    and then to other domains. Budgets sum to the smaller of the recipe's target size and the total capacity.
    """
    is_included = least(*(recipe.weight(depth + 1) for depth in range(len(LEVELS)))) > 0
    capacity = F.sum(
        when(is_included, floor(col("supply") * recipe.max_epochs)).otherwise(0)
    )
    target_tokens = (
        floor(F.sum("supply") * recipe.share)
        if recipe.tokens is None
        else lit(recipe.tokens)
    )
    with_root = leaves.withColumn("root", lit(True))
    budgets = with_root.groupBy("root").agg(
        least(target_tokens, capacity).alias("budget")
    )
    for depth in range(1, len(LEVELS) + 1):
        *parent_keys, level = "root", *LEVELS[:depth]
        nodes = with_root.groupBy(*parent_keys, level).agg(
            capacity.alias("capacity"), F.sum("supply").alias("supply")
        )
        children = join_on(
            nodes.withColumn("weight", recipe.weight(depth)),
            budgets.drop("supply"),
            parent_keys,
        )
        budgets = _split_budget(children, parent_keys, level).select(
            *parent_keys, level, "supply", "budget"
        )
    return budgets.drop("root")


def _split_budget(
    children: DataFrame, parent_keys: Sequence[str], level: str
) -> DataFrame:
    """Replace the parent's ``budget`` with each child's allocation, in whole tokens."""
    siblings = Window.partitionBy(*parent_keys)
    by_ratio_asc = siblings.orderBy(try_divide("capacity", "weight"), level)
    preceding_window = by_ratio_asc.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = by_ratio_asc.rowsBetween(Window.unboundedPreceding, 0)

    # A child is capped if it can't fill its share of the budget left by siblings with a lower capacity/weight ratio.
    remaining_budget = col("budget") - coalesce(
        F.sum("capacity").over(preceding_window), lit(0)
    )
    by_ratio_desc = siblings.orderBy(
        try_divide("capacity", "weight").desc(), desc(level)
    )
    remaining_weight = F.sum("weight").over(
        by_ratio_desc.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_capped = (col("capacity") == 0) | (
        col("capacity") * remaining_weight <= remaining_budget * col("weight")
    )
    shares = children.withColumn("is_short", is_capped).withColumns(
        {
            "rest": col("budget")
            - F.sum(expr("IF(is_short, capacity, 0)")).over(siblings),
            "weight_so_far": F.sum(expr("IF(is_short, 0, weight)")).over(
                cumulative_window
            ),
        }
    )
    # Round the cumulative share rather than each allocation so that the allocations sum to the budget.
    cumulative_share = F.round(
        col("rest") * try_divide("weight_so_far", F.max("weight_so_far").over(siblings))
    )
    allocation = least(
        col("reached") - lag("reached", default=0).over(by_ratio_asc), "capacity"
    )
    return shares.withColumn("reached", cumulative_share.cast("bigint")).withColumn(
        "budget", when(col("is_short"), col("capacity")).otherwise(allocation)
    )


def _epoch_sort_key(recipe: Recipe) -> Column:
    """Return the seeded hash that orders a leaf's documents within an epoch."""
    return xxhash64(lit(recipe.seed), "epoch", col("doc_id").cast("bigint"))


def _build_draws(docs: DataFrame, recipe: Recipe, tokens: Column | None) -> DataFrame:
    if tokens is None:
        tokens = map_text_column(
            docs.sparkSession, lambda texts: Words(texts).counts, "bigint"
        )
    columns = [
        "doc_id",
        recipe.domain().alias("domain"),
        "lang",
        "source",
        tokens.cast("bigint").alias("n_tokens"),
    ]
    doc_lengths = materialize(docs.select(*columns)).filter("n_tokens > 0")
    leaves = materialize(
        doc_lengths.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("supply"))
    )
    budgets = materialize(allocate_budgets(leaves, recipe).filter("budget > 0"))

    epochs = explode(expr("sequence(0, CAST((budget - 1) DIV supply AS INT))"))
    candidates = join_lookup(doc_lengths, budgets, LEVELS, "inner").withColumn(
        "epoch", epochs
    )
    with_sort_key = candidates.withColumn("turn", _epoch_sort_key(recipe))
    with_offsets = prefix_sums(
        with_sort_key, [*LEVELS, "epoch", "turn", "doc_id"], "n_tokens"
    ).rows
    leaf_starts = materialize(
        with_offsets.groupBy(*LEVELS).agg(F.min("offset").alias("leaf_start"))
    )
    draws = join_lookup(with_offsets, leaf_starts, LEVELS, "inner").selectExpr(
        "doc_id",
        *LEVELS,
        "epoch",
        "n_tokens",
        "offset - leaf_start AS token_offset",
        "budget AS leaf_budget",
    )
    return draws.filter("token_offset < leaf_budget")
