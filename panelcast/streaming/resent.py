"""Track the latest revision of each corrected report, handling duplicate and out-of-order delivery."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from panelcast.config import DEFAULT_RULES, BookingRules
from panelcast.functions.amounts import MONEY_TYPE, cast_decimals_to_double, sum_amounts
from panelcast.operators.resent import REPORT_KEY
from panelcast.operators.screening import screen_exports
from panelcast.plans.outputs import Outputs
from panelcast.sources.stored_table import StoredTable
from panelcast.sources.tables import get_table_schema
from panelcast.streaming.base import StreamJob

_REPORT_SUMMARY_SCHEMA = f"source_file string, nama_kantor string, revision int, n_rows bigint, n_superseded bigint, revenue {MONEY_TYPE}"


class ResentReportStream(StreamJob):
    """Maintain ``reports`` (one summary per report) and ``current_rows`` (the rows of each latest revision)."""

    def __init__(self, outputs: Outputs, rules: BookingRules = DEFAULT_RULES):
        super().__init__(outputs, rules)
        self.reports = StoredTable(
            self.spark,
            outputs.path("resent_reports"),
            _REPORT_SUMMARY_SCHEMA,
            REPORT_KEY,
        )
        row_schema = get_table_schema("resent_rows", rules.revenue_years)
        self.current_rows = StoredTable(
            self.spark, outputs.path("current_rows"), row_schema, ["source_row"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # No watermark: duplicates can arrive arbitrarily late, so row IDs stay in the state store indefinitely.
        return stream_df.filter(col("nama_kantor").isNotNull()).dropDuplicates(
            ["source_row"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        received_df = self.outputs.store(f"received/batch={batch_id}", batch_df)
        reports_df = self.reports.upsert(
            self._summarize(received_df, batch_id), batch_id
        )

        latest_revisions_df = reports_df.select(
            *REPORT_KEY, col("revision").alias("newest")
        )
        is_current = col("revision") == col("newest")
        inserts_df = received_df.join(latest_revisions_df, list(REPORT_KEY)).filter(
            is_current
        )
        superseded_df = (
            self.current_rows.read(before=batch_id)
            .join(latest_revisions_df, list(REPORT_KEY))
            .filter(~is_current)
        )
        change_type = when(is_current, "insert").otherwise("delete")
        changes_df = (
            inserts_df.unionByName(superseded_df)
            .withColumn("change_type", change_type)
            .drop("newest")
        )
        self.current_rows.merge(changes_df, batch_id)

    def _summarize(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return updated summaries for the reports in ``batch_df``, combining its rows with the stored totals."""
        row_revenue = reduce(
            add, (col(f"amount_{year_offset}") for year_offset in self.rules.years_back)
        )
        batch_summaries_df = (
            screen_exports(batch_df, self.rules)
            .groupBy(*REPORT_KEY, "revision")
            .agg(
                count("*").alias("n_rows"),
                lit(0).alias("n_superseded"),
                sum_amounts(when(col("reason").isNull(), row_revenue)).alias("revenue"),
            )
        )
        stored_summaries_df = self.reports.read(before=batch_id).join(
            batch_df.select(*REPORT_KEY).distinct(), list(REPORT_KEY)
        )
        n_seen = F.sum(col("n_rows") + col("n_superseded"))
        return (
            batch_summaries_df.unionByName(stored_summaries_df)
            .groupBy(*REPORT_KEY, "revision")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                n_seen.alias("n_seen"),
                sum_amounts("revenue").alias("revenue"),
            )
            .groupBy(*REPORT_KEY)
            .agg(
                F.max(struct("revision", "n_rows", "revenue")).alias("newest"),
                F.sum("n_seen").alias("n_seen"),
            )
            .select(
                *REPORT_KEY,
                "newest.*",
                (col("n_seen") - col("newest.n_rows")).alias("n_superseded"),
            )
        )

    def result(self) -> DataFrame:
        return cast_decimals_to_double(
            self.reports.read().withColumnRenamed("nama_kantor", "branch")
        )
