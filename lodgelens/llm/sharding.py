"""Contiguous shards of nearly equal byte size.

The rows are range-partitioned and sorted by their order columns.  Every task
adds running totals of rows and bytes over its own partition while the rows
stream through it, and the partitions' totals (one row each) give the offset
of every partition.  A row's global position in bytes is then its offset plus
its running total, and the row belongs to the shard that holds the middle of
its byte interval.  Shards are therefore contiguous in the given order, and a
shard's size differs from the target by less than the largest row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lodgelens.session import saved


def _add_running_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append each row's place in its partition and the bytes before it."""
    rows = size = 0
    for batch in batches:
        sizes = batch.column("_size").to_numpy(zero_copy_only=False)
        ends = size + np.cumsum(sizes)
        places = np.arange(rows, rows + len(sizes))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(places, pa.int64()), pa.array(ends - sizes, pa.int64())],
            names=[*batch.schema.names, "_place", "_before"],
        )
        if len(sizes):
            rows, size = rows + len(sizes), int(ends[-1])


def shard_by_bytes(rows: DataFrame, size: str, order_by: Sequence[str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's place in
    its shard, from 0) to ``rows``.

    ``size`` names a column of row sizes in bytes; null and negative sizes
    count as 0.  Rows are laid out by ``order_by``, nulls first; rows that tie
    follow one another in any order.  Repeated rows are separate rows.  If all
    sizes are 0, every row goes to shard 0.  An empty table gives no rows.
    All columns are carried along; names starting with ``_size``, ``_part``,
    ``_place`` or ``_before`` are taken by this operator.
    """
    laid_out = (
        rows.withColumn("_size", F.greatest(F.coalesce(F.col(size).cast("bigint"), F.lit(0)), F.lit(0)))
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
    )
    totals = [StructField("_place", LongType()), StructField("_before", LongType())]
    schema = StructType([*laid_out.schema.fields, *totals])
    placed = saved(laid_out.mapInArrow(_add_running_totals, schema), "shard-order")

    # One row per partition, so these windows see a few thousand rows at most.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = (
        placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.sum("_size").alias("_bytes"))
        .select(
            "_part",
            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
            F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
            F.sum("_bytes").over(everything).alias("_total"),
        )
    )
    middle = F.lit(2) * (F.col("_bytes_before") + F.col("_before")) + F.col("_size")
    in_shards = placed.join(offsets, "_part").withColumn("_row", F.col("_rows_before") + F.col("_place")).withColumn(
        "shard",
        F.when(F.col("_total") > 0, F.least(F.floor(middle / (F.lit(2) * F.col("_total")) * shards), F.lit(shards - 1)))
        .otherwise(0).cast("int"),
    )
    starts = in_shards.groupBy("shard").agg(F.min("_row").alias("_first"))
    return (
        in_shards.join(starts, "shard")
        .withColumn("slot", F.col("_row") - F.col("_first"))
        .select(*rows.columns, "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as a folder ``shard=<n>`` of Parquet files whose rows
    follow the slots; ``path`` must be new."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard").parquet(path)
