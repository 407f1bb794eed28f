"""Tests that the skew-resistant operators match their naive equivalents."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    least,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from panelcast.operators import joins
from panelcast.operators.components import connected_components
from panelcast.operators.ranking import rank_distinct_labels, add_running_totals
from panelcast.operators.spellings import cluster_branch_names
from tests.samples import collect_sorted_rows


def test_running_totals_match_window_function(spark, nothing_is_small):
    df = spark.range(3_000).select(
        "id", least(col("id") % 7, lit(2)).alias("part"), F.hash("id").alias("rank")
    )
    order = [desc("rank"), "id"]
    window = Window.partitionBy("part")
    expected_df = df.select(
        "id", F.sum("id").over(window.orderBy(*order)), F.sum("id").over(window)
    )
    totals_df = add_running_totals(df, order, {"so_far": col("id")}, group=["part"])
    assert collect_sorted_rows(
        totals_df.select("id", "so_far", "so_far_total")
    ) == collect_sorted_rows(expected_df)


def test_labels_are_ordered_by_code_point(spark):
    names = ["B10", "B2", "a", "\N{FULLWIDTH TILDE}", "\U0001f600"]
    labels_df = rank_distinct_labels(
        spark.createDataFrame([(name,) for name in names[::-1] * 2], "branch string"),
        ["branch"],
    )
    assert collect_sorted_rows(labels_df.select("position", "label")) == list(
        enumerate(names, start=1)
    )


def test_lookup_table_is_collected_only_within_row_count_and_size_limits(spark):
    assert (
        joins.LookupTable.of(spark.range(joins.SMALL_ROWS)).local.num_rows
        == joins.SMALL_ROWS
    )
    large_lookup = joins.LookupTable.of(spark.range(joins.SMALL_ROWS + 5))
    assert (
        large_lookup.local is None
        and large_lookup.frame.count() == joins.SMALL_ROWS + 5
    )
    oversized_row_df = spark.range(1).select(
        repeat(lit("x"), joins.MAX_SMALL_ROW_BYTES).alias("text")
    )
    assert joins.LookupTable.of(oversized_row_df).local is None


def test_cross_join_produces_each_pair_once(spark):
    joined_df = joins.cross_join_members(
        spark.range(7).toDF("row"), spark.range(600).toDF("member")
    )
    assert collect_sorted_rows(joined_df) == list(
        itertools.product(range(7), range(600))
    )


def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, nothing_is_small
):
    skewed_df = spark.range(4_000).select(
        "id", when(col("id") < 100, col("id")).otherwise(0).alias("key")
    )
    items_df = spark.range(150).select(
        (col("id") % 50).alias("key"), col("id").alias("item")
    )
    joined_df = joins.salted_join(skewed_df, items_df, ["key"], spread_by="id")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(items_df, "key")
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize("most_unsalted", [1_000, 100], ids=["plain", "salted"])
def test_connected_components_of_chain_and_star_graphs(
    spark, monkeypatch, most_unsalted
):
    monkeypatch.setattr(
        "panelcast.operators.components.MAX_UNSALTED_LINKS", most_unsalted
    )
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *itertools.pairwise(chain),
        *((999, spoke) for spoke in range(500, 800)),
        (1_000, 1_000),
    ]
    components = dict(
        connected_components(
            spark.createDataFrame(edges, "one long, other long")
        ).collect()
    )
    assert components == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 800), 999], 500
    )


def test_name_clusters_match_pairwise_comparison(spark):
    rng = random.Random(3)
    rows = [
        (
            "".join(rng.choices("aAbc\U0001f600", k=rng.randint(1, 6))),
            rng.choice(["K1", "K2", "K3", "K4", None]),
        )
        for _ in range(200)
    ]

    def is_one_edit_apart(name_a: str, name_b: str) -> bool:
        longer, shorter = sorted((name_a, name_b), key=len, reverse=True)
        if len(longer) == len(shorter):
            return sum(left != right for left, right in zip(longer, shorter)) == 1
        return any(
            longer[:index] + longer[index + 1 :] == shorter
            for index in range(len(longer))
        )

    clusters = {name: {name} for name, _ in rows}
    for (name_a, office_a), (name_b, office_b) in itertools.combinations(rows, 2):
        if name_a.upper() == name_b.upper() or (
            office_a
            and office_a == office_b
            and is_one_edit_apart(name_a.upper(), name_b.upper())
        ):
            merged = clusters[name_a] | clusters[name_b]
            clusters.update(dict.fromkeys(merged, merged))
    names = [name for name, _ in rows]
    expected = [
        (
            name,
            names.count(name),
            min(cluster, key=lambda member: (-names.count(member), member)),
            len(cluster),
        )
        for name, cluster in sorted(clusters.items())
    ]
    assert (
        collect_sorted_rows(
            cluster_branch_names(
                spark.createDataFrame(rows, "nama_kantor string, nama_kcu string")
            )
        )
        == expected
    )
