"""Tests for the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, when

from panelcast.operators import products, revenue
from panelcast.operators.joins import LookupTable
from panelcast.operators.ranking import top_n_per_group
from panelcast.operators.screening import screen_exports
from panelcast.queries import analysis, audits, cleaning, methods
from panelcast.sources.tables import read_table
from panelcast.workspace import checkpointed

# The JVM does not JIT-compile methods above this size, so they are interpreted for every row.
JIT_LIMIT_BYTES = 8_000


@pytest.fixture
def explain(spark, capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield capture_plan
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize(
    "query",
    [
        cleaning.master_panel,
        cleaning.engineered_features,
        analysis.cap_outliers,
        analysis.year_over_year_growth,
        methods.recursive_mean_forecast,
        methods.seasonal_smoothing_forecast,
    ],
)
def test_per_series_queries_add_no_shuffles_to_panel_plan(
    spark, small_tables, explain, query
):
    plan = explain(query(spark, small_tables))
    shuffle_keys = [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange \w+partitioning\((.*?)\)", plan)
    ]
    assert [keys for keys in shuffle_keys if keys != ["source_row"]] == [["branch"]]
    assert "partial_sum(revenue" in plan
    assert not re.search(
        "Cartesian|NestedLoop|SortMergeJoin|SinglePartition|Python", plan
    )


def test_revenue_is_aggregated_before_non_broadcast_name_join(
    spark, small_tables, explain, nothing_is_small, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        revenue,
        "checkpointed",
        lambda df: plans.append(explain(df)) or checkpointed(df),
    )
    join_plan = explain(
        revenue.monthly_revenue(read_table(spark, small_tables, "export_rows"))
    )
    (aggregation_plan,) = plans
    assert re.findall(
        r"Exchange \w+partitioning\((\w+)#\d+, (\w+)", aggregation_plan
    ) == [("date", "branch")]
    assert "partial_sum(revenue" in aggregation_plan and "Join" not in aggregation_plan
    assert "export_rows" not in join_plan and re.search(
        r"Join \[prod_num#\d+L, _salt", join_plan
    )


def assert_product_join_is_salted(plan: str) -> None:
    """Assert that the join is salted and only the name lookup and distinct salts shuffle on product code alone."""
    assert re.search(r"Join \[prod_num#\d+L, _salt#\d+L\].*LeftOuter", plan)
    unsalted_exchange_pattern = r"Exchange hashpartitioning\(prod_num#\d+L, \d+\).*\n((?:.*(?:Project|Filter) .*\n)*.*)"
    for child_plan in re.findall(unsalted_exchange_pattern, plan):
        assert re.search(
            r"HashAggregate\(keys=\[prod_num#\d+L, _salt#\d+L\]|Scan ExistingRDD\[prod_num",
            child_plan,
        ), child_plan


@pytest.mark.parametrize(
    "query",
    [
        cleaning.standardize_products,
        cleaning.dated_revenue_rows,
        audits.duplicate_key_audit,
        audits.restated_prior_year,
        audits.product_mapping_audit,
    ],
)
def test_export_rows_are_not_shuffled_on_unsalted_product_key(
    spark, small_tables, explain, nothing_is_small, query
):
    assert_product_join_is_salted(explain(query(spark, small_tables)))


def test_salted_join_spreads_skewed_and_null_keys_across_partitions(
    spark, nothing_is_small
):
    product_code = when(col("id") % 3 > 0, col("id") % 3)
    df = spark.range(9_000).withColumns(
        {"prod_num": product_code, "own_name": lit("OWN")}
    )
    name_lookup = LookupTable.of(
        spark.createDataFrame(
            [(1, "GIRO"), (None, "OTHER")], "prod_num bigint, product string"
        )
    )
    joined_df = products.join_product_names(df, name_lookup, spread_by=["id"])
    row_counts = (
        joined_df.groupBy("product", spark_partition_id())
        .count()
        .toPandas()
        .groupby("product")["count"]
    )
    assert (
        row_counts.sum().to_dict() == {"GIRO": 3_000, "OWN": 6_000}
        and (row_counts.max() < row_counts.sum() / 4).all()
    )


def test_product_dictionary_prunes_scan_to_three_columns(spark, small_tables, explain):
    plan = explain(cleaning.product_dictionary(spark, small_tables), "formatted")
    assert (
        "ReadSchema: struct<source_row:bigint,source_file:string,categori_produk:string>"
        in plan
    )


def test_generated_code_for_export_rows_stays_under_jit_limit(
    spark, small_tables, explain
):
    exports_df = read_table(spark, small_tables, "export_rows")
    for df in (
        products.collect_name_claims(screen_exports(exports_df)),
        revenue.monthly_revenue(exports_df),
        audits.revenue_control_totals(spark, small_tables),
        audits.restated_prior_year(spark, small_tables),
    ):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES


def test_top_n_applies_partial_limit_before_shuffle(spark, explain):
    df = spark.range(1_000, numPartitions=4).withColumn("part", col("id") % 2)
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        explain(top_n_per_group(df, ["part"], ["id"], 10)),
    )
