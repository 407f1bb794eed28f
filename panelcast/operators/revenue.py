"""Transform export rows into canonical products, dated revenue, monthly totals and the panel.

Each function scans the exports twice without persisting intermediate results: once for the product
names, which aggregate to a few rows per task, and once for the rows themselves. Functions that
aggregate revenue also count the branch column to size their partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from panelcast.config import DEFAULT_RULES, BookingRules
from panelcast.functions.amounts import MONEY_TYPE, sum_amounts
from panelcast.functions.labels import normalize_code
from panelcast.functions.months import file_month
from panelcast.functions.text import is_blank
from panelcast.operators import products
from panelcast.operators.filtering import filter_without_pushdown
from panelcast.operators.joins import LookupTable
from panelcast.operators.layout import PartitionLayout
from panelcast.operators.panel import Panel, densify
from panelcast.operators.screening import (
    OFFICE_COLUMNS,
    select_accepted_rows,
    screen_exports,
    unpivot_years,
)
from panelcast.workspace import checkpointed

MONTHLY_KEY = ("date", "branch", "product")
MONTHLY_SCHEMA = (
    f"date date, branch string, product string, revenue {MONEY_TYPE}, n_rows bigint"
)


def build_product_name_lookup(
    screened_df: DataFrame, rules: BookingRules = DEFAULT_RULES
) -> LookupTable:
    """Build a lookup table from ``prod_num`` to the canonical ``product``, with its size measured for joining."""
    catalogue_df = products.build_product_catalogue(
        products.collect_name_claims(screened_df, rules), rules
    )
    return LookupTable.of(
        catalogue_df.filter(col("prod_num").isNotNull()).select("prod_num", "product")
    )


def build_product_span_lookup(
    screened_df: DataFrame, rules: BookingRules = DEFAULT_RULES
) -> LookupTable:
    """Build a lookup table of each product key's canonical product and first and last booked month."""
    return LookupTable.of(
        products.build_product_catalogue(
            products.collect_name_claims(screened_df, rules), rules
        ).drop("claim")
    )


def standardize(
    exports_df: DataFrame, names: LookupTable, rules: BookingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the labelled rows of monthly files with their ``date``, normalized code and product from ``names``."""
    dated_df = exports_df.withColumn("date", file_month(col("source_file")))
    labelled_df = filter_without_pushdown(
        dated_df, col("date").isNotNull() & ~is_blank(col("categori_produk"))
    )
    joined_df = products.join_product_names(
        products.add_product_key(labelled_df), names, rules
    )
    normalized_code = normalize_code(col("prod_num"), rules).alias("prod_num")
    return joined_df.select(
        *dated_df.columns, normalized_code, "product"
    ).withColumnsRenamed(OFFICE_COLUMNS)


def standardize_exports(
    exports_df: DataFrame, rules: BookingRules = DEFAULT_RULES
) -> DataFrame:
    """Map the labelled rows of monthly files to canonical products, even if their branch or amounts are invalid."""
    return standardize(
        exports_df,
        build_product_name_lookup(screen_exports(exports_df, rules), rules),
        rules,
    )


def book_revenue(
    screened_df: DataFrame, names: LookupTable, rules: BookingRules = DEFAULT_RULES
) -> DataFrame:
    """Unpivot accepted rows into booked cells with ``date``, ``revenue`` and the product from ``names``."""
    return unpivot_years(
        products.join_product_names(
            products.add_product_key(select_accepted_rows(screened_df)), names, rules
        ),
        rules,
    )


def extract_booked_cells(
    exports_df: DataFrame, rules: BookingRules = DEFAULT_RULES
) -> DataFrame:
    """Like :func:`build_dated_revenue`, but in a single scan and without products, for branch-level analysis."""
    return unpivot_years(select_accepted_rows(screen_exports(exports_df, rules)), rules)


def build_dated_revenue(
    exports_df: DataFrame, rules: BookingRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per booked cell of the accepted export rows, with canonical product names."""
    screened_df = screen_exports(exports_df, rules)
    return book_revenue(
        screened_df, build_product_name_lookup(screened_df, rules), rules
    )


def aggregate_revenue(df: DataFrame, *key: str) -> DataFrame:
    """Sum ``revenue`` exactly and ``n_rows`` by ``key``, which defaults to date, branch and product."""
    return df.groupBy(*(key or MONTHLY_KEY)).agg(
        sum_amounts("revenue").alias("revenue"),
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
    )


def extract_keyed_cells(
    screened_df: DataFrame, rules: BookingRules = DEFAULT_RULES
) -> DataFrame:
    """Unpivot accepted rows into booked cells with their product key and ``n_rows`` set to 1."""
    return unpivot_years(
        products.add_product_key(select_accepted_rows(screened_df)), rules
    ).withColumn("n_rows", lit(1))


def sum_by_product(
    cells_df: DataFrame,
    names: LookupTable,
    layout: PartitionLayout,
    rules: BookingRules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate cells that have a product key by date, branch and the canonical product from ``names``.

    The result is partitioned by branch. Most groups contain a single cell, so only the hot branches in ``layout``
    get map-side pre-aggregation; other cells are shuffled as is. If the lookup is too large to broadcast, all
    cells are aggregated before the join.
    """
    key = ("date", "branch", *products.PRODUCT_KEY)
    cells_df = cells_df.select(*key, "revenue", "n_rows")
    if layout.hot:
        is_hot = layout.is_hot("branch")
        cells_df = cells_df.filter(~is_hot).unionByName(
            aggregate_revenue(cells_df.filter(is_hot), *key)
        )
    if names.local is None:
        cells_df = checkpointed(
            aggregate_revenue(
                cells_df.repartition(layout.n_tasks, "date", "branch"), *key
            )
        )
    joined_df = products.join_product_names(
        cells_df, names, rules, spread_by=["date", "branch"]
    )
    return aggregate_revenue(joined_df.repartition(layout.n_tasks, "branch"))


def _aggregate_monthly_revenue(
    screened_df: DataFrame, names: LookupTable, rules: BookingRules
) -> DataFrame:
    return sum_by_product(
        extract_keyed_cells(screened_df, rules),
        names,
        PartitionLayout.of(screened_df, "nama_kantor"),
        rules,
    )


def monthly_revenue(
    exports_df: DataFrame, rules: BookingRules = DEFAULT_RULES
) -> DataFrame:
    """Return reported revenue per month, branch and canonical product, without filling gaps."""
    screened_df = screen_exports(exports_df, rules)
    return _aggregate_monthly_revenue(
        screened_df, build_product_name_lookup(screened_df, rules), rules
    )


def build_panel(
    screened_df: DataFrame,
    product_spans: LookupTable,
    rules: BookingRules = DEFAULT_RULES,
) -> Panel:
    """Build the panel for the branches in ``screened_df`` and the products and months in ``product_spans``."""
    return densify(
        _aggregate_monthly_revenue(screened_df, product_spans, rules),
        product_spans,
        by_branch=True,
    )


def master_panel(exports_df: DataFrame, rules: BookingRules = DEFAULT_RULES) -> Panel:
    """Build the panel for every branch, product and month in the accepted export rows, filling gaps with 0."""
    screened_df = screen_exports(exports_df, rules)
    return build_panel(
        screened_df, build_product_span_lookup(screened_df, rules), rules
    )
