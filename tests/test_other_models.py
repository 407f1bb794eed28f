"""Tests for models other than the global model, validated on holdout months or against NumPy references."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, desc, lit, tan, when

from panelcast.config import ALL, TreeSettings
from panelcast.errors import InputError
from panelcast.functions.amounts import cast_decimals_to_double
from panelcast.models import (
    grouped,
    intervals,
    irregular,
    peers,
    reconciliation,
    segments,
    smoothing,
)
from panelcast.models.codes import encode_panel
from panelcast.models.evaluation import summarize_errors
from panelcast.operators import sketches, sparsity
from panelcast.operators.features import build_feature_table
from panelcast.queries import analysis, methods
from tests.samples import make_panel, collect_sorted_rows

FEW_TREES_SETTINGS = TreeSettings(trees=3, depth=6)
KEY_COLUMNS = ["branch", "product", "date"]


@pytest.fixture(scope="module")
def encoded(medium_panel):
    return encode_panel(medium_panel)[0]


@pytest.fixture(scope="module")
def features(medium_panel) -> pd.DataFrame:
    return (
        cast_decimals_to_double(build_feature_table(medium_panel)).toArrow().to_pandas()
    )


@pytest.fixture(scope="module")
def training_months(medium_panel) -> pd.DataFrame:
    return (
        cast_decimals_to_double(medium_panel.up_to(date(2025, 12, 1)).rows())
        .toArrow()
        .to_pandas()
    )


@pytest.mark.parametrize("group", ["product", "branch"])
def test_per_group_models_beat_last_month_baseline(medium_panel, group):
    errors = summarize_errors(
        grouped.predict_holdout_per_group(medium_panel, group)
    ).first()
    assert errors.n_test == 10 * medium_panel.series.count()
    assert errors.mae < 0.8 * errors.baseline_mae


def test_branch_model_does_not_leak_holdout_or_other_branch_data(spark):
    def collect_predictions(other: list[int], last: int) -> list[tuple]:
        series = {
            "own": [1, 2, 4] * 8 + [3, last],
            "flat": [2] * 26,
            "late": [0] * 24 + [7, 1],
            "other": other,
        }
        scored_df = grouped.predict_holdout_per_group(
            make_panel(spark, series), "branch"
        ).where("branch != 'other'")
        return collect_sorted_rows(
            scored_df.select("branch", "date", "fitted", "prediction")
        )

    rows = collect_predictions([1] * 26, last=5)
    assert rows == collect_predictions(list(range(26)), last=500)
    assert [row[2:] for row in rows[:4]] == [(True, pytest.approx(2))] * 2 + [
        (False, 0),
        (False, 7),
    ]


def test_errors_are_reported_per_group(spark, odd_tables, tmp_path):
    scored_pdf = methods.per_branch_models(spark, odd_tables, str(tmp_path)).toPandas()
    report_df = spark.read.csv(
        str(tmp_path / "reports/errors_per_branch"),
        header=True,
        multiLine=True,
        escape='"',
    )
    assert np.isfinite(scored_pdf.prediction).all()
    assert report_df.columns == ["branch", "n_test", "mae", "baseline_mae"]
    assert len(report_df.collect()) == scored_pdf.branch.nunique()


def test_prediction_intervals_have_80_percent_coverage_and_bounded_width(
    medium_panel, features
):
    pdf = (
        intervals.compute_prediction_intervals(medium_panel)
        .toPandas()
        .merge(features[[*KEY_COLUMNS, "lag_1"]])
    )
    assert pdf.prediction.between(pdf.lower_bound, pdf.upper_bound).all()
    steady = pdf[pdf.steady]
    assert (
        0.75
        < steady.revenue.between(steady.lower_bound, steady.upper_bound).mean()
        < 0.85
    )
    assert (steady.upper_bound - steady.lower_bound).mean() < 3 * (
        steady.lag_1 - steady.revenue
    ).abs().mean()


def test_hybrid_selects_method_by_demand_pattern(encoded):
    profiles_df = sparsity.profile_sparsity(encoded)
    pdf = irregular.forecast_hybrid(encoded, FEW_TREES_SETTINGS, horizon=2).toPandas()
    pdf = pdf.merge(profiles_df.select("branch", "product", "pattern").toPandas())
    assert len(pdf) == 2 * encoded.series.count() and np.isfinite(pdf.forecast).all()
    methods_by_pattern = {
        "smooth": "model",
        "erratic": "model",
        "intermittent": "sparse",
        "lumpy": "sparse",
        "empty": "zero",
    }
    assert (pdf.method == pdf.pattern.map(methods_by_pattern)).all()
    assert (pdf[pdf.method == "zero"].forecast == 0).all()
    sparse_pdf = pdf[pdf.method == "sparse"]
    assert len(
        sparse_pdf.merge(smoothing.forecast_intermittent(profiles_df).toPandas())
    ) == len(sparse_pdf)


def test_hybrid_rejects_regular_series_with_insufficient_history(spark):
    with pytest.raises(InputError, match="regular series cannot be modelled"):
        irregular.forecast_hybrid(
            encode_panel(make_panel(spark, {"KC": [1, 2, 1]}))[0], FEW_TREES_SETTINGS
        )
    zero_df = irregular.forecast_hybrid(
        encode_panel(make_panel(spark, {"KC": [0, 0]}))[0],
        FEW_TREES_SETTINGS,
        horizon=1,
    )
    assert collect_sorted_rows(zero_df) == [(date(2024, 3, 1), "KC", "P", 0, "zero")]


def test_occurrence_probabilities_beat_global_and_per_series_base_rates(
    medium_panel, training_months
):
    pdf = irregular.predict_occurrence_probabilities(medium_panel).toPandas()
    base_rates = (
        training_months.assign(active=training_months.revenue != 0)
        .groupby(["branch", "product"])
        .active.mean()
    )
    base_rates = base_rates[(base_rates > 0) & (base_rates <= 0.5)]
    assert len(pdf) == 10 * len(base_rates) and pdf.probability.between(0, 1).all()
    assert ((pdf.probability - pdf.active) ** 2).mean() < 0.9 * (
        (base_rates.mean() - pdf.active) ** 2
    ).mean()

    history = (
        cast_decimals_to_double(medium_panel.rows())
        .toPandas()
        .sort_values(KEY_COLUMNS)
        .eval("earned = revenue != 0")
    )
    by_series = history.groupby(["branch", "product"]).earned
    pdf = pdf.merge(
        history.assign(
            own_rate=(by_series.cumsum() - history.earned + 0.5)
            / (by_series.cumcount() + 2)
        )
    )
    assert ((pdf.probability - pdf.active) ** 2).mean() < (
        (pdf.own_rate - pdf.active) ** 2
    ).mean()


def test_capped_model_is_evaluated_on_uncapped_revenue(
    encoded, features, training_months
):
    pdf = (
        irregular.predict_with_capped_spikes(encoded, FEW_TREES_SETTINGS)
        .toPandas()
        .merge(features[[*KEY_COLUMNS, "revenue", "lag_1"]])
    )
    assert len(pdf) == 10 * encoded.series.count()
    assert (pdf.prediction - pdf.revenue).abs().mean() < (
        pdf.lag_1 - pdf.revenue
    ).abs().mean()
    positive_revenue = (
        training_months[training_months.revenue > 0]
        .groupby(["branch", "product"])
        .revenue
    )
    caps = pdf.dropna().groupby(["branch", "product"]).cap.first()
    pd.testing.assert_series_equal(
        caps,
        5 * positive_revenue.median()[positive_revenue.count() >= 6],
        check_names=False,
    )


def test_cold_start_forecast_follows_launch_curve_of_older_series(spark):
    series = {
        "halving": [0, 8, 4, 2, 1, 0, 0, 0],
        "always there": [9] * 8,
        "new": [0] * 7 + [10],
        "refund": [0] * 6 + [-1, 0],
        "empty": [0] * 8,
    }
    forecasts_df = irregular.forecast_cold_start(make_panel(spark, series))
    assert [
        row[2:]
        for row in collect_sorted_rows(
            forecasts_df.select("branch", "date", "forecast", "age", "mean_since_start")
        )
    ] == [
        (5, 1, 10),
        (2.5, 1, 10),
        (1.25, 1, 10),
        *[(0, 2, -0.5)] * 3,
    ]


@pytest.mark.parametrize("coherent", [False, True])
def test_reconciliation_matches_weighted_least_squares(spark, coherent):
    leaves = [
        ("R1", "K1", "A"),
        ("R1", "K1", "B"),
        ("R1", "K2", "C"),
        ("R2", "K1", "D"),
        (ALL, ALL, ALL),
    ]
    nodes = sorted({leaf[:depth] for leaf in leaves for depth in range(4)})
    summing_matrix = np.array(
        [[leaf[: len(node)] == node for leaf in leaves] for node in nodes], float
    )
    rng = np.random.default_rng(0)
    base = (
        summing_matrix @ rng.uniform(1, 9, len(leaves))
        if coherent
        else rng.uniform(1, 9, len(nodes))
    )
    variances = rng.uniform(0.1, 5, len(nodes))
    rows = [
        (
            len(node),
            *(*node, ALL, ALL, ALL)[:3],
            date(2027, 1, 1),
            float(value),
            float(variance),
        )
        for node, value, variance in zip(nodes, base, variances)
    ]
    schema = "depth int, region string, kcu string, branch string, date date, base_forecast double, variance double"
    forecasts_df = reconciliation.reconcile(spark.createDataFrame(rows, schema))
    reconciled = collect_sorted_rows(forecasts_df.select("base_forecast", "forecast"))

    weights = variances[:, None] ** -0.5
    expected = (
        summing_matrix
        @ np.linalg.lstsq(summing_matrix * weights, base * weights[:, 0], rcond=None)[0]
    )
    np.testing.assert_allclose(
        reconciled, sorted(zip(base, base if coherent else expected))
    )


def test_reconciliation_makes_office_forecasts_coherent(spark, small_tables):
    pdf = methods.reconciled_office_forecast(spark, small_tables).toPandas()
    by_level = pdf.pivot_table(
        index="date",
        columns="level",
        values=["forecast", "base_forecast"],
        aggfunc="sum",
    )
    assert len(by_level) == 10
    for level in ("region", "kcu", "branch"):
        np.testing.assert_allclose(by_level.forecast[level], by_level.forecast["total"])
    assert not np.allclose(
        by_level.base_forecast["branch"], by_level.base_forecast["total"]
    )
    recent_df = (
        analysis.office_rollup(spark, small_tables)
        .where("level = 'total'")
        .orderBy(desc("date"))
        .limit(12)
    )
    assert by_level.forecast["total"].mean() == pytest.approx(
        recent_df.toPandas().revenue.mean(), rel=0.3
    )


def test_segment_clustering_converges(medium_panel):
    mixes_df = segments.compute_product_mixes(medium_panel)
    pdf = (
        segments.segment_branches(mixes_df)
        .join(mixes_df.select("branch", "mix"), "branch")
        .toPandas()
    )
    points = np.stack(pdf.mix)
    np.testing.assert_allclose(points.sum(axis=1), 1)
    centroids = np.stack(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        pdf.distance, distances[np.arange(len(pdf)), pdf.segment], atol=1e-12
    )
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert (pdf.distance**2).sum() < 0.8 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("n_branches", [1, 3, 3_000])
def test_nearest_peers_have_high_recall_with_duplicate_mixes(spark, n_branches):
    points = np.random.default_rng(1).dirichlet(np.ones(20), n_branches)
    points[: n_branches // 3] = points[0]
    mixes_df = spark.createDataFrame(
        [(f"{n:04d}", mix) for n, mix in enumerate(points.tolist())], ["branch", "mix"]
    )
    pdf = (
        peers.find_nearest_peers(mixes_df)
        .toPandas()
        .sort_values(["branch", "distance", "peer"])
    )
    n_peers = min(5, n_branches - 1)
    assert list(pdf.position) == list(range(1, n_peers + 1)) * n_branches
    assert (
        not pdf.duplicated(["branch", "peer"]).any() and (pdf.branch != pdf.peer).all()
    )

    branch_idx = pdf.branch.astype(int)
    peer_idx = pdf.peer.astype(int)
    np.testing.assert_allclose(
        pdf.distance,
        np.linalg.norm(points[branch_idx] - points[peer_idx], axis=1),
        atol=1e-12,
    )
    kth_distances = np.array(
        [np.sort(np.linalg.norm(points - point, axis=1))[n_peers] for point in points]
    )
    assert (pdf.distance <= kth_distances[branch_idx] + 1e-12).sum() >= 0.93 * len(pdf)


def test_sketch_estimates_are_within_error_bounds(spark):
    id_col = col("id")
    df = spark.range(120_000, numPartitions=5).select(
        lit("P").alias("product"),
        add_months(lit(date(2025, 1, 1)), (id_col % 3 * 6).cast("int")).alias("date"),
        (F.abs(F.hash(id_col)) % 90_000).cast("string").alias("branch"),
        when(id_col % 5 < 2, id_col % 5).otherwise(tan(id_col)).alias("revenue"),
    )
    active = df.where("revenue != 0").toArrow().to_pandas()

    def assert_percentiles_close(
        estimates, values: pd.Series, percentiles: tuple[int, ...]
    ) -> None:
        for percentile in percentiles:
            estimate = estimates[f"p{percentile}"]
            assert (
                (values < estimate).mean() - 0.002
                <= percentile / 100
                <= (values <= estimate).mean() + 0.002
            )

    for row in sketches.estimate_revenue_quantiles(df).collect():
        values = active.revenue[pd.to_datetime(active.date).dt.year == row.year]
        assert row.n_values == len(values)
        assert_percentiles_close(row, values, (10, 50, 90, 99))
    errors_df = df.where("revenue != 0").select(
        "product", lit(1).alias("step"), col("revenue").alias("error")
    )
    assert_percentiles_close(
        sketches.estimate_error_bands(errors_df).first(), active.revenue, (10, 50, 90)
    )

    for row in sketches.estimate_active_branches(df).collect():
        in_trailing_year = (active.date <= row.date) & (
            active.date > row.date.replace(year=row.date.year - 1)
        )
        assert row.branches_month == pytest.approx(
            active.branch[active.date == row.date].nunique(), rel=0.03
        )
        assert row.branches_year == pytest.approx(
            active.branch[in_trailing_year].nunique(), rel=0.03
        )
