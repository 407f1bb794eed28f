"""Join helpers that handle unexpectedly large tables and skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from panelcast.workspace import checkpointed

# A table is collected to the driver only if it is within both limits, which together allow 32 MiB.
SMALL_ROWS = 2_048
MAX_SMALL_ROW_BYTES = 16_384

# Maximum row count for broadcasting a table of keys.
MAX_BROADCAST_KEYS = 200_000

NUM_SALT_BUCKETS = 256
MEMBERS_PER_BLOCK = 256


@dataclass(frozen=True)
class LookupTable:
    """A materialized, size-checked table that is usually small, such as the product list.

    Attributes:
        frame: The table, with a broadcast hint if it is small and checkpointed otherwise.
        local: The same rows collected to the driver if the table is small, otherwise ``None``.
    """

    frame: DataFrame
    local: pa.Table | None

    @classmethod
    def of(cls, df: DataFrame) -> LookupTable:
        local_table = _collect_if_small(df)
        if local_table is None:
            return cls(checkpointed(df), None)
        return cls(broadcast(df.sparkSession.createDataFrame(local_table)), local_table)

    def attach(
        self,
        df: DataFrame,
        on: Sequence[str],
        spread_by: Column | str,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Left-join the table, or only the given ``columns``, to ``df``. Safe for low-cardinality or skewed keys.

        A small table is broadcast. A larger one uses :func:`salted_join` to avoid shuffling on the join key alone.
        """
        lookup_df = self.frame if columns is None else self.frame.select(*on, *columns)
        if self.local is not None:
            return df.join(lookup_df, list(on), "left")
        return salted_join(df, lookup_df, on, spread_by, "left")


def _collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return ``None`` if it exceeds the row count or row size limit."""
    flagged_df = df.withColumn(
        "_short", octet_length(to_json(struct("*"))) <= MAX_SMALL_ROW_BYTES
    )
    masked_df = flagged_df.withColumns(
        {name: when(col("_short"), col(name)) for name in df.columns}
    )
    table = masked_df.limit(SMALL_ROWS + 1).toArrow()
    if table.num_rows > SMALL_ROWS or not all(table["_short"].to_pylist()):
        return None
    return table.drop_columns("_short")


def apply_join_hint(keys_df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``keys_df`` has few rows, otherwise a sort-merge join. It should be cheap to count.

    Spark would decide by file size, which is a poor estimate of the memory that repetitive keys need.
    """
    return (
        broadcast(keys_df)
        if keys_df.count() <= MAX_BROADCAST_KEYS
        else keys_df.hint("merge")
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting ``left_df`` to spread each key's rows, null included, across tasks.

    Intended for joins where every key is hot or the output fans out; adaptive query execution splits
    neither. ``right_df`` is replicated only for the salts each key uses, so the copies never outnumber
    the output rows. Finding those salts scans the join key and ``spread_by`` of ``left_df`` a second time.
    """
    salted_df = left_df.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(NUM_SALT_BUCKETS))
    )
    replicated_df = right_df.join(salted_df.select(*on, "_salt").distinct(), list(on))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def cross_join_members(df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Cross join ``df`` with the single-column table ``members_df``, which may be of any size.

    Members are grouped into blocks, and each row is matched with every block once in a salted equi-join,
    so neither table is broadcast and no task holds more than one block of members at a time.
    """
    (member_col,) = members_df.columns
    n_blocks = max(1, math.ceil(members_df.count() / MEMBERS_PER_BLOCK))
    n_salts = df.sparkSession.sparkContext.defaultParallelism
    blocks_df = (
        members_df.groupBy(pmod(F.hash(member_col), lit(n_blocks)).alias("_block"))
        .agg(collect_list(member_col).alias("_members"))
        .withColumn("_salt", explode(sequence(lit(0), lit(n_salts - 1))))
    )
    replicated_df = df.withColumn(
        "_salt", pmod(F.hash(*df.columns), lit(n_salts))
    ).withColumn("_block", explode(sequence(lit(0), lit(n_blocks - 1))))
    joined_df = replicated_df.join(blocks_df.hint("merge"), ["_block", "_salt"])
    return joined_df.select(*df.columns, explode("_members").alias(member_col))
