"""Forecasts for series that standard regression handles poorly: sparse, spiky and cold-start series."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    sequence,
    transform,
    zeroifnull,
)

from panelcast.config import (
    DEFAULT_TREES,
    HOLDOUT_START,
    HORIZON,
    PANEL_KEY,
    SERIES_KEY,
    TreeSettings,
)
from panelcast.errors import InputError
from panelcast.functions.amounts import safe_divide
from panelcast.functions.series import nonzero_indexes, to_double_array, exact_sum
from panelcast.models.boosted import (
    TRAILING_MEAN,
    feature_array,
    fit_trees,
    forecast_with_trees,
    predict,
    split_by_time,
)
from panelcast.models.recursion import FORECAST_COLUMNS
from panelcast.models.smoothing import forecast_intermittent, expand_forecast_horizon
from panelcast.operators import sparsity
from panelcast.operators.features import (
    LAG_COLUMNS,
    build_lag_features,
    build_latest_state,
)
from panelcast.operators.filtering import filter_without_pushdown
from panelcast.operators.joins import LookupTable
from panelcast.operators.outliers import SPIKE_FACTOR, twice_positive_median
from panelcast.operators.panel import Panel
from panelcast.sources.csv_tables import FORECAST_SCHEMA
from panelcast.sources.tables import create_empty_df
from panelcast.workspace import checkpointed

# A series counts as new for this many months, including its first active month.
COLD_START_MONTHS = 3

# Number of examples at which a product's ramp-up factor and the global factor get equal weight.
SHRINKAGE_PRIOR_COUNT = 20


def forecast_hybrid(
    encoded_panel: Panel, settings: TreeSettings = DEFAULT_TREES, horizon: int = HORIZON
) -> DataFrame:
    """Forecast each series with a ``method`` selected by its sparsity pattern.

    Regular series share a boosted tree model (model), sparse series use smoothing (sparse) and empty series
    are forecast as zero (zero). Raises ``InputError`` if there are regular series but too few months to train on.
    """
    profiled_df = checkpointed(
        sparsity.profile_sparsity(encoded_panel).select(
            *encoded_panel.series.columns, "pattern"
        )
    )
    regular_panel = encoded_panel.with_series(
        profiled_df.filter(col("pattern").isin(*sparsity.REGULAR_PATTERNS))
    )
    train_df = build_lag_features(regular_panel)
    state_df = build_latest_state(regular_panel, min_months=1)
    if regular_panel.series.isEmpty():
        model_forecasts = create_empty_df(profiled_df.sparkSession, FORECAST_SCHEMA)
    elif encoded_panel.months.length <= len(LAG_COLUMNS):
        raise InputError(
            f"the regular series cannot be modelled: no month has {len(LAG_COLUMNS)} months of history"
        )
    else:
        model_forecasts = forecast_with_trees(
            fit_trees(train_df, TRAILING_MEAN, settings), state_df, horizon
        )

    sparse_forecasts = forecast_intermittent(profiled_df).select(
        *SERIES_KEY, "forecast", lit("sparse").alias("method")
    )
    zero_forecasts = profiled_df.filter(
        col("pattern") == sparsity.EMPTY_PATTERN
    ).select(*SERIES_KEY, lit(0.0).alias("forecast"), lit("zero").alias("method"))
    flat_forecasts = expand_forecast_horizon(
        encoded_panel.with_series(sparse_forecasts.unionByName(zero_forecasts)), horizon
    ).drop("step")
    return model_forecasts.select(
        *FORECAST_COLUMNS, lit("model").alias("method")
    ).unionByName(flat_forecasts)


def predict_occurrence_probabilities(
    panel: Panel, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict the probability of nonzero revenue for each sparse series and holdout month, using only earlier months.

    A series is sparse if at least one and at most half of its months before ``cutoff`` are active.
    All sparse series share one logistic regression, with each series' activity rate to date as a feature.
    """
    panel, n_train_months = panel.checkpointed(), panel.months.count_before(cutoff)

    def append_running_count(counts: Column, amount: Column) -> Column:
        return array_append(counts, element_at(counts, -1) + (amount != 0).cast("int"))

    # seen[i] is the number of active months before month i.
    counts_df = panel.series.withColumn(
        "seen", aggregate("history", lit([0]).cast("array<int>"), append_running_count)
    )
    active_counts = col("seen")
    index = col("index")
    active_df = panel.by_month().filter(col("revenue") != 0)
    branch_months_df = active_df.groupBy("branch").agg(
        collect_set(index).alias("branch_months")
    )
    sparse_df = checkpointed(
        filter_without_pushdown(
            counts_df, active_counts[n_train_months].between(1, n_train_months // 2)
        ).join(branch_months_df, "branch")
    )

    def count_active_months(max_lag: int, min_lag: int) -> Column:
        return (
            active_counts[greatest(index - min_lag + 1, lit(0))]
            - active_counts[greatest(index - max_lag, lit(0))]
        )

    activity_rate = (active_counts[index] + 0.5) / (index + 2)
    features = array(
        log(activity_rate / (1 - activity_rate)),
        ((index == 0) | array_contains("branch_months", index - 1)).cast("int"),
        (active_counts[index] == 0).cast("int"),
        *(count_active_months(lag, lag) for lag in (1, 2, 3, 6, 12)),
        count_active_months(6, 1),
        count_active_months(12, 1),
    )
    monthly_df = (
        panel.with_series(sparse_df)
        .by_month()
        .withColumns(
            {"active": col("revenue") != 0, "features": array_to_vector(features)}
        )
    )
    test_df = monthly_df.filter(index >= n_train_months)
    if sparse_df.isEmpty():
        return test_df.select(*PANEL_KEY, "active", lit(0.0).alias("probability"))
    train_df = monthly_df.filter(index < n_train_months).select(
        "features", col("active").cast("double").alias("label")
    )
    classifier = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)
    probability = vector_to_array(col("probability"))[1]
    return classifier.transform(test_df).select(
        *PANEL_KEY, "active", probability.alias("probability")
    )


def predict_with_capped_spikes(
    encoded_panel: Panel,
    settings: TreeSettings = DEFAULT_TREES,
    cutoff: date = HOLDOUT_START,
) -> DataFrame:
    """Train on revenue clipped to each series' ``cap``, and return holdout predictions with the uncapped actuals.

    The cap is computed from the training months only; it is null for a series with too few positive months.
    """
    history = col("history")
    twice_median = twice_positive_median(
        F.slice(history, 1, encoded_panel.months.count_before(cutoff))
    )
    capped_df = (
        encoded_panel.series.withColumn(
            "cap", (twice_median * SPIKE_FACTOR).cast("double") / 2
        )
        .withColumn("uncapped", to_double_array(history))
        .withColumn(
            "history", transform("uncapped", lambda value: least(value, col("cap")))
        )
    )
    train_df, test_df = split_by_time(
        encoded_panel.with_series(capped_df).checkpointed(), cutoff
    )
    scored_df = predict(
        fit_trees(train_df, TRAILING_MEAN, settings),
        feature_array(TRAILING_MEAN),
        test_df,
    )
    return scored_df.select(
        *PANEL_KEY, col("uncapped")[col("index")].alias("revenue"), "prediction", "cap"
    )


def forecast_cold_start(panel: Panel, horizon: int = 3) -> DataFrame:
    """Forecast new series from the ramp-up of older series at the same age.

    For each age and forecast step, the model is the ratio of later revenue to mean revenue since the
    series started. It is fitted per product and shrunk towards the global ratio for products with few
    examples. Series active in the panel's first month have an unknown age and are excluded from training.
    """
    n_months = panel.months.length
    history = col("history")
    start = col("start")
    age = col("age")
    step = col("step")
    series_df = checkpointed(
        panel.series.withColumn("start", get(nonzero_indexes(history), 0))
    )
    mean_since_start = safe_divide(exact_sum(F.slice(history, start + 1, age)), age)

    examples_df = (
        series_df.filter(start.between(1, n_months - COLD_START_MONTHS - 1))
        .withColumn("age", explode(sequence(lit(1), lit(COLD_START_MONTHS))))
        .withColumn("level", mean_since_start)
    )
    by_product = (
        expand_forecast_horizon(panel.with_series(examples_df), horizon)
        .withColumn("outcome", get(history, start + age + step - 1).cast("double"))
        .filter(col("outcome").isNotNull() & (col("level") > 0))
        .groupBy("product", age, step)
        .agg(
            F.sum("outcome").alias("outcome"),
            F.sum("level").alias("level"),
            count("*").alias("n_examples"),
        )
    )
    by_product = LookupTable.of(by_product).frame
    global_factors_df = by_product.groupBy(age, step).agg(
        (F.sum("outcome") / F.sum("level")).alias("overall")
    )

    global_factor = coalesce("overall", lit(1.0))
    product_weight = col("n_examples") / (col("n_examples") + SHRINKAGE_PRIOR_COUNT)
    factor = global_factor + zeroifnull(
        product_weight * (col("outcome") / col("level") - global_factor)
    )
    new_series_df = series_df.filter(start >= n_months - COLD_START_MONTHS).withColumn(
        "age", n_months - start
    )
    new_series_df = new_series_df.withColumn("mean_since_start", mean_since_start)
    return (
        expand_forecast_horizon(panel.with_series(new_series_df), horizon)
        .join(by_product, ["product", "age", "step"], "left")
        .join(global_factors_df, ["age", "step"], "left")
        .withColumn(
            "forecast",
            greatest(factor, lit(0.0)) * greatest("mean_since_start", lit(0.0)),
        )
        .select(*FORECAST_COLUMNS, age, "mean_since_start")
    )
