"""Evaluate models on held-out rows, against simple baselines, and on synthetic ledgers that isolate one property."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from ledgerfold.models.anomalies import invoice_anomaly_scores
from ledgerfold.models.ratings import predict_missing_ratings
from ledgerfold.models.segments import segment_counterparties
from ledgerfold.models.tiers import predict_missing_tiers
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_rows,
    fixture_ledger_path,
    normalize_rows,
    collect_sorted_rows,
    run_sql,
)


def spread(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(2).argmin(1)


def k_means(points: np.ndarray, seed: int) -> np.ndarray:
    labels = nearest_centroids(
        points, np.random.default_rng(seed).choice(points, 5, replace=False)
    )
    for _ in range(40):
        labels = nearest_centroids(
            points, np.array([points[labels == label].mean(0) for label in set(labels)])
        )
    return labels


@pytest.mark.parametrize(
    "job",
    [
        predict_missing_tiers,
        predict_missing_ratings,
        segment_counterparties,
        invoice_anomaly_scores,
    ],
)
def test_empty_ledger_returns_no_rows(spark, empty_ledger, job):
    assert job(spark, empty_ledger).collect() == []


def test_tier_model_outperforms_rating_band_median_baseline(spark):
    ledger = fixture_ledger_path("sf0.01")
    bands = run_sql(
        "SELECT counter_party, floor(avg(rating)) AS band FROM invoices GROUP BY ALL",
        ledger,
    ).to_pandas()
    rows = predict_missing_tiers(spark, ledger).toPandas().merge(bands)
    train = rows[rows.split_name == "train"]
    test = rows[rows.split_name == "test"]
    baseline = test.band.map(
        train.groupby("band").known_tier.quantile(0.5, "lower")
    ).fillna(train.known_tier.median())
    assert (test.predicted_tier - test.known_tier).abs().mean() < (
        baseline - test.known_tier
    ).abs().mean()
    assert rows.predicted_tier.between(
        train.known_tier.min(), train.known_tier.max()
    ).all()


def test_tier_model_learns_nonlinear_mapping_from_training_rows_only(spark, tmp_path):
    tier_by_rating = [7, 1, 9, 2]
    invoices = [(i, "L1", f"C{i}", i % 4, "ARAP", None) for i in range(100)]
    tiers = [(f"C{i}", 50 if i % 5 == 0 else tier_by_rating[i % 4]) for i in range(90)]
    splits = [
        "missing" if i >= 90 else "train" if i % 5 else "test" for i in range(100)
    ]
    result = predict_missing_tiers(
        spark, add_rows(tmp_path, invoices=invoices, tiers=tiers)
    ).drop("known_tier")
    assert collect_sorted_rows(result) == normalize_rows(
        (f"C{n}", splits[n], tier_by_rating[n % 4]) for n in range(100)
    )


def test_tier_model_predicts_for_every_non_null_counterparty(
    spark, as_if_huge, awkward_ledger
):
    rows = predict_missing_tiers(spark, awkward_ledger).collect()
    counterparties = {row[2] for row in generate_edge_case_tables()["invoices"]} - {
        None
    }
    assert sorted(row.counter_party for row in rows) == sorted(counterparties)
    train_tiers = [row.known_tier for row in rows if row.split_name == "train"]
    assert all(
        min(train_tiers) <= row.predicted_tier <= max(train_tiers) for row in rows
    )


def test_tier_model_handles_all_null_ratings_and_values(spark, tmp_path):
    invoices = [(i, "L1", f"C{i}", None, None, None) for i in (1, 2, 3, 4)]
    ledger = add_rows(
        tmp_path, invoices=invoices, tiers=[("C1", 1), ("C2", 2), ("C3", 9)]
    )
    assert {
        row.predicted_tier for row in predict_missing_tiers(spark, ledger).collect()
    } == {2}


def test_rating_model_outperforms_counterparty_mean_baseline(spark):
    ledger = fixture_ledger_path("sf0.01")
    train = run_sql(
        "SELECT * FROM invoices WHERE rating IS NOT NULL AND invoice_id % 5 <> 0",
        ledger,
    ).to_pandas()
    test = (
        predict_missing_ratings(spark, ledger).where("split_name = 'test'").toPandas()
    )
    baseline = test.counter_party.map(
        train.groupby("counter_party").rating.mean()
    ).fillna(train.rating.mean())
    assert ((test.predicted_rating - test.rating) ** 2).mean() < (
        (baseline - test.rating) ** 2
    ).mean()


def test_rating_model_handles_edge_cases_without_label_leakage(
    spark, as_if_huge, awkward_ledger, tmp_path
):
    tables = generate_edge_case_tables()
    result = predict_missing_ratings(spark, awkward_ledger)
    expected = [row for row in tables["invoices"] if row[3] is None or row[0] % 5 == 0]
    assert collect_sorted_rows(
        result.drop("split_name", "predicted_rating")
    ) == normalize_rows(expected)
    assert all(-2 <= row.predicted_rating <= 20 for row in result.collect())

    held_out = {row for row in expected if row[3] is not None}
    altered_invoices = [
        (*row[:3], 99, *row[4:]) if row in held_out else row
        for row in tables["invoices"]
    ]
    altered_result = predict_missing_ratings(
        spark, add_rows(tmp_path, invoices=altered_invoices, tiers=tables["tiers"])
    )
    before, after = (
        dict(df.select("counter_party", "predicted_rating").collect())
        for df in (result, altered_result)
    )
    assert before == pytest.approx(after)


def test_predictions_are_null_without_training_rows(spark, tmp_path):
    ledger = add_rows(
        tmp_path, invoices=[(5, "L1", "C1", 3, "ARAP", 1)], tiers=[("C1", 2)]
    )
    assert collect_sorted_rows(predict_missing_tiers(spark, ledger)) == [
        ("C1", 2, "test", None)
    ]
    ratings = predict_missing_ratings(spark, ledger)
    assert (
        ratings.first().predicted_rating is None and ratings.dtypes[-1][1] == "double"
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", None])
def test_segmentation_cost_is_close_to_best_k_means_restart(
    spark, awkward_ledger, scale
):
    ledger = fixture_ledger_path(scale) if scale else awkward_ledger
    features_sql = """
        SELECT counter_party, ln(count(*)), avg(rating), avg(if(status = 'ARAP', 1, 0)) FROM invoices
        WHERE counter_party IS NOT NULL GROUP BY ALL HAVING count(rating) > 0
    """
    expected = (
        run_sql(features_sql, ledger)
        .to_pandas()
        .set_index("counter_party")
        .sort_index()
    )
    rows = (
        segment_counterparties(spark, ledger)
        .toPandas()
        .set_index("counter_party")
        .sort_index()
    )
    assert np.allclose(
        np.c_[np.log(rows.invoice_count), rows.mean_rating, rows.arap_share], expected
    )

    points = ((expected - expected.mean()) / expected.std(ddof=0)).to_numpy()
    labels = rows.segment.to_numpy() - 1
    assert set(labels) == set(range(5))
    assert (
        nearest_centroids(
            points, np.array([points[labels == label].mean(0) for label in range(5)])
        )
        == labels
    ).mean() >= 0.95
    assert spread(points, labels) <= 1.2 * min(
        spread(points, k_means(points, seed)) for seed in range(30)
    )


def optimal_clustering_cost(points: np.ndarray, num_clusters: int) -> float:
    """Return the minimum within-cluster sum of squares over all clusterings, by dynamic programming on subsets."""
    subsets = np.arange(2 ** len(points))
    members = (subsets[:, None] >> np.arange(len(points))) & 1
    cluster_costs = members @ (points**2).sum(1) - ((members @ points) ** 2).sum(
        1
    ) / np.maximum(members.sum(1), 1)
    masks, submasks = np.nonzero((subsets[:, None] & subsets) == subsets)
    min_costs = cluster_costs
    for _ in range(num_clusters - 1):
        min_costs = np.minimum.reduceat(
            cluster_costs[submasks] + min_costs[masks ^ submasks],
            np.searchsorted(masks, subsets),
        )
    return min_costs[-1]


def test_segmentation_is_near_optimal_on_small_ledgers(spark, tmp_path):
    def compute_cost_ratio(seed: int) -> float:
        rng = random.Random(seed)
        invoices = [
            (
                0,
                "L1",
                f"C{counterparty_id}",
                rng.randint(1, 20),
                rng.choice(["ARAP", "ACCR"]),
                1,
            )
            for counterparty_id in range(8 + seed % 5)
            for _ in range(rng.choice([1, 2, 3, 9, 40]))
        ]
        rows = segment_counterparties(
            spark, add_rows(tmp_path / str(seed), invoices=invoices)
        ).toPandas()
        points = np.c_[np.log(rows.invoice_count), rows.mean_rating, rows.arap_share]
        points = (points - points.mean(0)) / points.std(0)
        assert set(rows.segment) == set(range(1, 6))
        return spread(points, rows.segment.to_numpy() - 1) / optimal_clustering_cost(
            points, 5
        )

    with ThreadPoolExecutor(4) as pool:
        assert max(pool.map(compute_cost_ratio, range(20))) <= 1.1


@pytest.mark.parametrize(
    "ratings",
    [
        [4, 4, 4],
        [1, 1, 2, 3],
        [1] * 50 + [2, 3, 4, 10**6],
        [1] * 50 + [2, 3, 4, 5, 10**6],
    ],
)
def test_segment_count_matches_distinct_points_up_to_limit(spark, tmp_path, ratings):
    invoices = [
        (i, "L1", f"C{i}", rating, "ARAP", 1) for i, rating in enumerate(ratings)
    ]
    segments = segment_counterparties(spark, add_rows(tmp_path, invoices=invoices))
    assignments = collect_sorted_rows(
        segments.select("mean_rating", "segment").distinct()
    )
    assert len(assignments) == len(set(ratings))
    assert {segment for _, segment in assignments} == set(
        range(1, min(len(assignments), 5) + 1)
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark, tmp_path):
    rng = random.Random(6)
    inliers = [
        (
            n,
            f"L{n % 2}",
            f"C{n % 10}",
            n % 10 + rng.choice([1, 2]),
            "ARAP",
            rng.randrange(900, 1100),
        )
        for n in range(3000)
    ]
    anomalies = {
        "rating": (-1, "L0", "C0", 10, "ARAP", 1000),
        "value": (-2, "L0", "C2", 3, "ARAP", 90_000),
        "status": (-3, "L0", "C4", 5, "VOID", 1000),
        "pairing": (-4, "L1", "C6", 7, "ARAP", 1000),
        "tier": (-5, "L0", "rare", 6, "ARAP", 1000),
    }
    tiers = [("rare", 12), *((f"C{i}", 1) for i in range(10))]
    scores = invoice_anomaly_scores(
        spark, add_rows(tmp_path, invoices=[*inliers, *anomalies.values()], tiers=tiers)
    )
    top_rows = scores.orderBy("anomaly_score", ascending=False).take(len(anomalies))
    assert {row.main_reason: row[:6] for row in top_rows} == anomalies


def test_every_edge_case_row_has_finite_anomaly_score(
    spark, as_if_huge, awkward_ledger
):
    rows = invoice_anomaly_scores(spark, awkward_ledger).collect()
    assert normalize_rows(row[:6] for row in rows) == normalize_rows(
        generate_edge_case_tables()["invoices"]
    )
    assert all(0 <= row.anomaly_score < np.inf for row in rows)
