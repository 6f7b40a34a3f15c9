"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.session import scratch_path


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a table below ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that outlive executors, and Spark knows
    the table's true size when it chooses joins. The files stay until that
    folder is cleaned.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def common_slots(slots_of: Callable[[DataFrame], DataFrame], texts: DataFrame, documents: int, least: int) -> np.ndarray:
    """The slots that at least ``least`` of about ``documents`` sampled documents fill.

    ``slots_of`` gives a row for each document and ``slot``. The sample does not
    grow with the input, so neither does the share of slots that count as common.
    """
    share = min(1.0, documents / max(texts.count(), 1))
    sample = texts.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    counts = slots_of(sample).groupBy("slot").count().where(F.col("count") >= least)
    return counts.select("slot").toArrow()["slot"].to_numpy()
