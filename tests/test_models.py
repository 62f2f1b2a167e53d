import math
from datetime import date
from hashlib import md5
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from strikesieve.analytics.queries import implied_volatility
from strikesieve.models import profiles, queries
from strikesieve.models.fitting import FeatureSpec, StoredClassifier
from tests.awkward import generate_edge_case_tables, write_tables
from tests.brute_force import read_rows, query_sql_rows
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows


def held_out_auc(scored: list[tuple]) -> float:
    """Compute ROC AUC on the test split. Each row must end with (split, label, probability)."""
    assert all(0 <= row[-1] <= 1 for row in scored)
    test_pdf = pd.DataFrame(
        [row[-2:] for row in scored if row[-3] == "test"],
        columns=["label", "probability"],
    )
    n_pos = test_pdf.label.sum()
    n_neg = (~test_pdf.label).sum()
    return (
        test_pdf.probability.rank()[test_pdf.label].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)


def load_scaled_profiles(data_dir: str) -> dict[str, np.ndarray]:
    rows = [
        row
        for row in query_sql_rows(data_dir, "latest_answers")
        if all(row[feature] is not None for feature in profiles.FEATURE_COLUMNS)
    ]
    points = np.array(
        [[row[feature] for feature in profiles.FEATURE_COLUMNS] for row in rows], float
    )
    scaled = (points - points.mean(axis=0)) / np.where(
        np.ptp(points, axis=0) > 0, points.std(axis=0), np.inf
    )
    return {row["symbol"]: point for row, point in zip(rows, scaled)}


def test_similar_companies_are_exact_nearest_neighbours(spark, any_dir):
    points = load_scaled_profiles(any_dir)
    actual = collect_rows(queries.similar_companies(spark, any_dir))
    all_points = np.array(list(points.values()))
    assert (
        len({(symbol, peer) for symbol, _, peer, _ in actual if symbol != peer})
        == len(actual)
        == 5 * len(points)
    )
    for symbol, rank, peer, distance in actual:
        assert distance == pytest.approx(
            math.dist(points[symbol], points[peer]), abs=1e-9
        )
        assert distance == pytest.approx(
            np.sort(np.linalg.norm(all_points - points[symbol], axis=1))[rank], abs=1e-9
        )


def test_clusters_are_compact_and_converged(spark, any_dir):
    points_by_symbol = load_scaled_profiles(any_dir)
    symbols, clusters, distances = map(
        np.array, zip(*collect_rows(queries.fundamentals_clusters(spark, any_dir)))
    )
    points = np.array([points_by_symbol[symbol] for symbol in symbols])
    assert sorted(symbols) == sorted(points_by_symbol)
    assert set(clusters) == set(range(min(8, len(np.unique(points, axis=0)))))

    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in sorted(set(clusters))]
    )
    assert distances == pytest.approx(
        np.linalg.norm(points - centroids[clusters], axis=1), abs=1e-9
    )
    assert (
        np.mean(
            distances
            <= np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1) + 1e-9
        )
        >= 0.97
    )
    assert (distances**2).sum() <= (points**2).sum() / 2


def test_rare_points_get_separate_clusters_despite_many_duplicates(spark, warehouse):
    rows = [(str(n), 1.0, 1.0, 1.0, 1e-4 * n if n < 7 else 9.0) for n in range(3000)]
    companies_df = make_df(
        spark,
        ", ".join(
            [
                "symbol string",
                *(f"{feature} double" for feature in profiles.FEATURE_COLUMNS),
            ]
        ),
        rows,
    )
    profiles.fit_clusters(companies_df, warehouse.table("profiles"))
    assert (
        profiles.assign_clusters(companies_df, warehouse.table("profiles"))
        .select("cluster")
        .distinct()
        .count()
        == 8
    )


def test_implied_volatility_reproduces_premium(spark, any_dir):
    def black_scholes_price(idea: dict, volatility: float) -> float:
        sign = 1 if idea["type"] == "Call" else -1
        cdf = NormalDist().cdf
        std_dev = volatility * math.sqrt(
            (idea["expiry"] - idea["captured_at"].date()).days / 365
        )
        d1 = math.log(idea["price"] / idea["strike"]) / std_dev + std_dev / 2
        return sign * (
            idea["price"] * cdf(sign * d1) - idea["strike"] * cdf(sign * (d1 - std_dev))
        )

    def is_solvable(idea: dict) -> bool:
        if not all((idea[name] or 0) > 0 for name in ("price", "strike", "premium")):
            return False
        has_expired = (idea["expiry"] or date.min) <= idea["captured_at"].date()
        if (
            has_expired
            or idea["premium"] - black_scholes_price(idea, 1e-15) < 0.005 - 1e-10
        ):
            return False
        return (
            black_scholes_price(idea, 0.01)
            <= idea["premium"]
            <= black_scholes_price(idea, 5)
        )

    volatilities = {
        row[:2]: row[-1] for row in collect_rows(implied_volatility(spark, any_dir))
    }
    options = (
        row
        for row in query_sql_rows(any_dir, "typed_ideas")
        if row["report"] != "credit_spreads"
    )
    ideas = {(row["report"], row["src_pos"]): row for row in options}
    is_solved = {
        key: volatility is not None for key, volatility in volatilities.items()
    }
    assert is_solved == {key: is_solvable(idea) for key, idea in ideas.items()}
    for key, volatility in volatilities.items():
        assert volatility is None or black_scholes_price(
            ideas[key], volatility
        ) == pytest.approx(ideas[key]["premium"], abs=1e-9)


def test_profitability_model(spark, any_dir, data_dir):
    def build_expected_row(response: dict) -> tuple:
        if response["ebitda"] is None:
            return response["symbol"], "unknown", None
        is_held_out = md5(response["symbol"].encode()).hexdigest()[0] in "0123"
        return (
            response["symbol"],
            "test" if is_held_out else "train",
            response["ebitda"] > 0,
        )

    scored = collect_rows(queries.profitability_model(spark, any_dir))
    assert_same_rows(
        [row[:-1] for row in scored],
        [
            build_expected_row(response)
            for response in query_sql_rows(any_dir, "latest_answers")
        ],
    )
    assert any_dir != data_dir or held_out_auc(scored) >= 0.7


def test_idea_outcome_model(spark, any_dir, data_dir):
    def assign_split(idea: dict) -> str:
        if idea["expiry"] < date(2025, 3, 3):
            return "train"
        return "test" if idea["captured_at"].date() >= date(2025, 3, 3) else "gap"

    ideas = query_sql_rows(any_dir, "typed_ideas")
    splits = {
        (idea["report"], idea["src_pos"]): assign_split(idea)
        for idea in ideas
        if idea["expiry"]
    }
    outcomes = {
        (row["report"], row["src_pos"]): row["worthless"]
        for row in query_sql_rows(any_dir, "idea_outcomes")
    }
    scored = collect_rows(queries.idea_outcome_model(spark, any_dir))
    assert_same_rows(
        [row[:-1] for row in scored],
        [(*key, splits[key], label) for key, label in outcomes.items()],
    )
    assert held_out_auc(scored) >= 0.65 or any_dir != data_dir


def test_next_day_activity_model(spark, any_dir, data_dir):
    active_pairs = {
        (row["symbol"], row["seen_at"].date())
        for row in read_rows(any_dir, "unusual_volume")
    }
    days = sorted({day for _, day in active_pairs})
    next_day = dict(zip(days, days[1:]))

    def build_expected_row(symbol: str, day: date) -> tuple:
        if day not in next_day:
            return symbol, day, "unknown", None
        return (
            symbol,
            day,
            "train" if day < date(2025, 3, 10) else "test",
            (symbol, next_day[day]) in active_pairs,
        )

    scored = collect_rows(queries.next_day_activity_model(spark, any_dir))
    assert_same_rows(
        [row[:-1] for row in scored],
        [build_expected_row(*pair) for pair in active_pairs if pair[0] is not None],
    )
    assert held_out_auc(scored) >= 0.65 or any_dir != data_dir


def test_premium_model_beats_median_baseline(spark, data_dir):
    scored_pdf = queries.premium_model(spark, data_dir).toPandas()
    train_pdf = scored_pdf[scored_pdf.split == "train"]
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert np.isfinite(scored_pdf.predicted).all() and (scored_pdf.predicted >= 0).all()
    assert (test_pdf.actual - test_pdf.predicted).abs().mean() <= 0.8 * (
        test_pdf.actual - train_pdf.actual.median()
    ).abs().mean()


def test_premium_model_scores_every_tradable_idea(spark, awkward_dir):
    expected = []
    for idea in query_sql_rows(awkward_dir, "typed_ideas"):
        day = idea["captured_at"].date()
        is_quoted = all(
            (idea[name] or 0) > 0 for name in ("price", "strike", "premium")
        )
        is_open = (idea["expiry"] or day) > day
        if (
            idea["report"] != "credit_spreads"
            and is_quoted
            and is_open
            and idea["iv_rank"] is not None
        ):
            split = "train" if day < date(2025, 3, 10) else "test"
            expected.append(
                (
                    idea["report"],
                    idea["src_pos"],
                    split,
                    idea["premium"] / idea["price"],
                )
            )
    assert_same_rows(
        queries.premium_model(spark, awkward_dir)
        .where("predicted >= 0")
        .drop("predicted"),
        expected,
    )


def test_held_out_premiums_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    baseline_df = queries.premium_model(spark, awkward_dir).drop("actual")
    held_out_keys = {row[:2] for row in collect_rows(baseline_df) if row[2] == "test"}
    tables = generate_edge_case_tables()
    for name in ("short_puts", "covered_calls"):
        tables[name] = [
            {**row, "premium": "$9"} if (name, row["src_pos"]) in held_out_keys else row
            for row in tables[name]
        ]
    assert held_out_keys
    assert_same_rows(
        queries.premium_model(spark, write_tables(tmp_path, tables)).drop("actual"),
        baseline_df,
    )


@pytest.mark.parametrize("label", [True, False])
def test_model_trained_on_single_class_scores_after_reload(spark, warehouse, label):
    features = FeatureSpec({"x": "x"})
    df = make_df(
        spark,
        "x double, label boolean",
        [(1.0, label), (None, label), (math.inf, label)],
    )
    StoredClassifier(warehouse, "model", features).train(df)
    assert all(
        round(row[-1]) == label
        for row in collect_rows(
            StoredClassifier(warehouse, "model", features).score(df)
        )
    )
    with pytest.raises(ValueError, match="other features"):
        StoredClassifier(warehouse, "model", FeatureSpec({"x": "-x"})).score(df)
