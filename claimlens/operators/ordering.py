"""Ordering, top-k and consecutive positions over a global order.

Top-k uses ``orderBy(...).limit(k)``, which Spark plans as a distributed
``TakeOrderedAndProject`` (each task keeps its own k best). Numbering a
whole table range-partitions and sorts its rows, checkpoints the result so
partition membership is fixed, and gives each row its partition's offset plus
its index inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.session import checkpoint_dir


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k (int) in front."""
    best = df.orderBy(*order).limit(k)
    # The window only ever sees the k rows that survived the limit.
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *[c for c in df.columns])


def ordered_positions(
    df: DataFrame,
    order: Sequence[Column],
    position_col: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """All rows of ``df`` with consecutive 1-based positions in ``order``.

    ``order`` must be a total order up to fully identical rows. The frame is
    computed once and spread over ``partitions`` range partitions (default: the
    session's shuffle partitions), so no task holds more than its share.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning needs plain sort expressions; the checkpoint pins
    # each row's partition so the offsets below stay valid on recomputation.
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: the running total is bounded by the partition count.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    local_index = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + local_index + 1).alias(position_col), *[F.col(f"`{c}`") for c in df.columns]
    )
