"""Parse the lines of forecast CSV files into typed rows.

Spark's CSV parser silently repairs malformed quoting and short lines, so each line is validated with
a regex instead, and invalid lines are tagged with the reason they failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    length,
    lit,
    regexp_extract,
    replace,
    substr,
    when,
)

from panelcast.functions.amounts import NUMBER_PATTERN, is_finite

FIELDS = ("date", "branch", "product", "forecast")

_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = r"\A" + ",".join([_FIELD_PATTERN] * len(FIELDS)) + r"\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_forecast_lines(lines_df: DataFrame) -> DataFrame:
    """Drop empty and header lines, then add a ``status`` and the parsed fields, which are null for invalid lines."""
    line = col("line_text")
    date, branch, product, forecast = map(col, FIELDS)
    typed_columns = {
        "date": when(date.rlike(_DATE_PATTERN), date.try_cast("date")),
        "forecast": when(
            forecast.rlike(rf"\A{NUMBER_PATTERN}\z"), forecast.try_cast("double")
        ),
    }
    status = (
        when(~line.rlike(_LINE_PATTERN), "bad_shape")
        .when(date.isNull(), "bad_date")
        .when((branch == "") | (product == ""), "no_key")
        .when(~is_finite(forecast), "bad_number")
        .otherwise("ok")
    )
    return (
        lines_df.filter(~line.isin("", ",".join(FIELDS)))
        .withColumns(
            {
                name: regexp_extract(line, _LINE_PATTERN, group)
                for group, name in enumerate(FIELDS, 1)
            }
        )
        .withColumns({name: _unquote_field(col(name)) for name in FIELDS})
        .withColumns(typed_columns)
        .withColumn("status", status)
        .withColumns({name: when(col("status") == "ok", col(name)) for name in FIELDS})
    )


def _unquote_field(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
