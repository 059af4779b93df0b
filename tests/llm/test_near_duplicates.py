"""Tests for near-duplicate clustering, using an all-pairs comparison as the reference."""

from __future__ import annotations

import random
from unittest import mock

from pyspark.sql.functions import lit

from ledgerfold.llm import clustering, near_duplicates
from ledgerfold.llm.key_filter import WORDS_SETTING
from ledgerfold.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from ledgerfold.llm.queries import near_duplicate_groups
from ledgerfold.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    preserves_clashing_columns,
    generate_text,
    shingles,
    with_clashing_columns,
    words,
)
from tests.support import (
    assert_matches_sql,
    create_df,
    fixture_ledger_path,
    settings,
    work_done,
)


def edited(original: list[str], num_edits: int, seed: int) -> str:
    positions = random.Random(seed).sample(range(len(original)), num_edits)
    return " ".join(
        f"edit{seed}" if pos in positions else word for pos, word in enumerate(original)
    )


def cluster_in_one_bucket(
    spark, shingle_sets: dict[int, set[int]]
) -> tuple[dict[int, int], int]:
    """Cluster the sets in a single LSH bucket and return their component labels and the comparison count."""
    shingles_df = create_df(
        spark,
        [(node, sorted(shingle_set)) for node, shingle_set in shingle_sets.items()],
        clustering.SHINGLE_SET_SCHEMA,
    )
    signatures = shingles_df.selectExpr(
        "node",
        "bigint(size(shingles)) AS size",
        "binary(string(shingles)) AS digest",
        "array(0L) AS buckets",
    )
    with mock.patch.object(
        clustering, "_confirmed", wraps=clustering._confirmed
    ) as verify_spy:
        labels = dict(
            clustering.find_similarity_components(
                materialize(signatures), lambda _: shingles_df, 80
            ).collect()
        )
    return {node: labels.get(node, node) for node in shingle_sets}, sum(
        call.args[0].count() for call in verify_spy.mock_calls
    )


def test_clusters_match_all_pairs_comparison(spark, as_if_huge):
    chain_words = words(400, 1)
    long_doc_words = words(30_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(edited(words(120, 3), n % 6, n) for n in range(150)),
        *(
            f"{generate_text(70, 4)} {generate_text(10 + n % 30, 100 + n)}"
            for n in range(150)
        ),
        *(
            "a b c d e f g",
            "A B\tc d e f g h",
            "a b c d e f",
            "x y z",
            "X  y z",
            "É",
            "é",
        ),
        *(edited(long_doc_words, 100, n) for n in range(2)),
    ]
    random.Random(0).shuffle(texts)
    shingle_sets = {doc_id: shingles(text, 4) for doc_id, text in enumerate(texts, -9)}
    actual = find_near_duplicates(
        documents(spark, enumerate(texts, -9)), SimilarityConfig(shingle_words=4)
    )
    assert sorted(map(tuple, actual.collect())) == [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in brute_force_components(shingle_sets).items()
    ]


def test_links_similar_members_that_match_no_cluster_centre(spark):
    rng = random.Random(0)
    shingle_sets = {
        0: set(range(500, 520)),
        **{node: set(rng.sample(range(19), 14)) for node in range(1, 120)},
    }
    expected = brute_force_components(shingle_sets)
    assert cluster_in_one_bucket(spark, shingle_sets)[0] == expected and 40 < len(
        set(expected.values())
    ) < len(shingle_sets)


def test_hot_bucket_needs_about_one_comparison_per_member(spark):
    near_duplicate_sets = {node: {*range(100), -node} for node in range(1, 400)}
    partial_overlap_sets = {
        node: {*range(75), *range(1000 * node, 1000 * node + 26)}
        for node in range(400, 800)
    }
    labels, comparisons = cluster_in_one_bucket(
        spark, near_duplicate_sets | partial_overlap_sets
    )
    assert (
        labels == {node: 1 if node < 400 else node for node in range(1, 800)}
        and comparisons < 800
    )


def test_unique_signatures_are_not_rewritten(spark):
    columns = (
        "id AS node",
        "1L AS size",
        "binary(string(id % 9990)) AS digest",
        "array(id % 9990) AS buckets",
    )
    signatures = materialize(spark.range(10_000).selectExpr(*columns))
    with work_done(spark) as metrics:
        labels = clustering.find_similarity_components(
            signatures,
            lambda _: create_df(spark, [], clustering.SHINGLE_SET_SCHEMA),
            80,
        )
        assert sorted(map(tuple, labels.collect())) == [
            (9990 + node, node) for node in range(10)
        ]
    assert sum(metrics.written) < 100


def test_drop_near_duplicates_preserves_remaining_rows(spark):
    text = generate_text(80, 0)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (4, None),
        (6, None),
        (7, ""),
        (None, "no id"),
    ]
    docs = with_clashing_columns(documents(spark, rows)).withColumn("kept", lit("mine"))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and preserves_clashing_columns(
        deduplicated.collect()
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == [3, 4, 6, 7]


def test_builds_shingle_sets_only_for_candidates_when_key_filter_is_saturated(spark):
    texts = [
        *(generate_text(60, n) for n in range(200)),
        *(f"{generate_text(60, n)} more" for n in range(40)),
    ]
    with settings(spark, {WORDS_SETTING: "1"}):
        with mock.patch.object(
            clustering, "_confirmed", wraps=clustering._confirmed
        ) as verify_spy:
            with mock.patch.object(
                near_duplicates, "materialize_alone", lambda _, compute: compute()
            ):
                actual = find_near_duplicates(documents(spark, enumerate(texts)))
    assert sorted((row.doc_id, row.component_id) for row in actual.collect()) == [
        (n, n % 200) for n in range(240)
    ]
    assert verify_spy.call_args.args[1].count() == 80


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicate_groups_match_reference_sql(spark):
    corpus = fixture_ledger_path("sf0.01")
    assert_matches_sql(
        near_duplicate_groups(spark, corpus), near_duplicate_groups, corpus
    )
