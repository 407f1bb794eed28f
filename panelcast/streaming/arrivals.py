"""Streaming jobs that ingest workbooks from a drop folder and track daily row and branch counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if
from pyspark.sql.streaming import StreamingQuery

from panelcast.config import DEFAULT_RULES, BookingRules
from panelcast.operators.screening import screen_exports
from panelcast.plans.outputs import Outputs
from panelcast.sources import workbooks
from panelcast.sources.append_log import AppendLog
from panelcast.sources.files import LISTING_SCHEMA, read_files
from panelcast.sources.stored_table import StoredTable
from panelcast.sources.tables import read_parquet_paths
from panelcast.streaming.base import StreamJob, folder_reader
from panelcast.workspace import checkpointed


class WorkbookStream(StreamJob):
    """Ingest each monthly workbook into the raw table exactly once, quarantining invalid files.

    :meth:`discover` appends new files in the drop folder to a file log. The stream reads that log, so each batch
    accesses only its own files. Move a file into the drop folder only after it is fully written.
    """

    def __init__(
        self,
        outputs: Outputs,
        drop_folder: str,
        rules: BookingRules = DEFAULT_RULES,
        files_per_batch: int = 10_000,
    ):
        super().__init__(outputs, rules)
        self.drop_folder = drop_folder
        self.files_per_batch = files_per_batch
        self.announced = outputs.folder / "announced_files"
        self.batches = AppendLog(
            outputs.folder / "decoded_workbooks", workbooks.record_schema(rules)
        )

    def discover(self) -> None:
        """List the drop folder and append previously unseen files to the file log."""
        seen_files_df = read_parquet_paths(
            self.spark,
            LISTING_SCHEMA,
            [self.announced.path] if self.announced.exists() else [],
        )
        new_files_df = workbooks.list_folder(self.spark, self.drop_folder).join(
            seen_files_df, "file_path", "left_anti"
        )
        new_files_df = checkpointed(new_files_df.hint("rebalance"))
        if not (self.announced.exists() and new_files_df.isEmpty()):
            new_files_df.write.option(
                "maxRecordsPerFile", self.files_per_batch
            ).parquet(self.announced.path, mode="append")

    def arrivals(self) -> DataFrame:
        """Discover new files and return the stream of logged files to pass to ``start`` or ``catch_up``."""
        self.discover()
        file_log_df = folder_reader(
            self.spark, LISTING_SCHEMA, files_per_batch=1
        ).parquet(self.announced.path)
        return read_files(file_log_df, self.drop_folder)

    def watch(self, interval: str) -> list[StreamingQuery]:
        """Poll for new workbooks every ``interval`` and ingest them until both returned queries are stopped."""
        ingest_query = self.start(self.arrivals())
        rate_df = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        discovery_writer = rate_df.writeStream.foreachBatch(
            lambda *_: self.discover()
        ).trigger(processingTime=interval)
        return [discovery_writer.start(), ingest_query]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return workbooks.decode(stream_df, self.rules).records

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < self.batches.next_number():
            return
        with self.batches.writing(batch_id) as path:
            batch_df.write.parquet(path, mode="overwrite")
            stored_workbooks = workbooks.DecodedWorkbooks(
                read_parquet_paths(self.spark, self.batches.schema, [path])
            )
            self.outputs.quarantine(
                f"files/batch={batch_id}", workbooks.bad_files(stored_workbooks.files())
            )

    def raw_rows(self) -> DataFrame:
        """Return the rows of all workbooks ingested so far."""
        return workbooks.DecodedWorkbooks(self.batches.read()).rows()

    def result(self) -> DataFrame:
        """Return the row count, branch count and last sheet row of each ingested file."""
        by_file = self.raw_rows().groupBy("file_path", "date")
        return by_file.agg(
            count("*").alias("n_rows"),
            count_distinct("nama_kantor").alias("n_branches"),
            F.max("sheet_row").alias("last_sheet_row"),
        )


class ArrivalCountStream(StreamJob):
    """Count rows, rejected rows and new branches per monthly file and arrival day.

    Running counts are stored per branch because a late row can move a branch's first-seen day earlier.
    """

    output_mode = "update"

    def __init__(self, outputs: Outputs, rules: BookingRules = DEFAULT_RULES):
        super().__init__(outputs, rules)
        schema = "source_file string, nama_kantor string, arrival_day date, n_rows bigint, n_rejected bigint"
        key_columns = ["source_file", "nama_kantor", "arrival_day"]
        self.table = StoredTable(
            self.spark, outputs.path("arrival_counts"), schema, key_columns
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        validated_df = screen_exports(stream_df, self.rules).withColumn(
            "arrival_day", col("loaded_at").cast("date")
        )
        return validated_df.groupBy(*self.table.key).agg(
            count("*").alias("n_rows"), count("reason").alias("n_rejected")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits its state as the batch is consumed, so materialize it even if a replay skips the write.
        self.table.upsert(checkpointed(batch_df), batch_id)

    def result(self) -> DataFrame:
        first_seen_day = F.min("arrival_day").over(
            Window.partitionBy("source_file", "nama_kantor")
        )
        is_new = col("nama_kantor").isNotNull() & (col("arrival_day") == first_seen_day)
        by_day = (
            self.table.read()
            .withColumn("is_new", is_new)
            .groupBy("source_file", "arrival_day")
        )
        return by_day.agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_rejected").alias("n_rejected"),
            count_if("is_new").alias("n_new_branches"),
        )
