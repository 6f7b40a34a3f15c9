"""Mix sources to target weights by Pareto order sampling.

A source's target says how many copies its documents should have on average,
say 1.4. Everyone gets the certain whole copy. For the rest, documents are
ranked by the odds of a random draw over the odds of inclusion, and the lowest
ranks get one more copy until the source's target is reached. The odds of
inclusion differ between documents: longer ones are likelier to come again,
unless another preference is given. So the mix has a fixed size, and a rerun
takes the same documents.

Everything runs as DataFrame functions. Ranks are summed in narrow slices
first; only the slice in which a source reaches its target is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.tables import written

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_COPIES = 2
#: Slices of the rank order per source; each holds about this fraction of its documents.
SLICES = 1 << 16

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_copies: int = MAX_COPIES) -> DataFrame:
    """Split ``share`` times the size of all documents among the sources.

    ``sizes`` has the columns ``source`` and ``size``. Sources in code-point
    order, NULL last, take ``weights`` in turn. No target exceeds
    ``max_copies`` times its source's size; what is cut off goes to the others
    by weight. Returns ``source``, ``source_size`` and ``target``. Sources with
    no words get 0. The windows sort one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    everything = Window.partitionBy()
    weighted = totals.withColumns({
        "weight": F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")),
        "wanted": share * F.sum("source_size").over(everything),
        "most": max_copies * F.col("source_size").cast("double"),
    })
    # Sources reach their cap in the order of cap over weight.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    left = F.col("wanted") - F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    capped = weighted.withColumns({"capped": F.col("most") * weight_left <= left * F.col("weight")})
    free = lambda value: F.sum(F.when(~F.col("capped"), value)).over(everything)
    spare = F.col("wanted") - F.coalesce(F.sum(F.when(F.col("capped"), F.col("most"))).over(everything), F.lit(0.0))
    target = F.when(F.col("capped"), F.col("most")).otherwise(F.col("weight") * spare / free(F.col("weight")))
    return capped.select("source", "source_size", target.alias("target"))


def with_copies(
    docs: DataFrame,
    size: Column,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_copies: int = MAX_COPIES,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 11,
    preference: Column | None = None,
) -> DataFrame:
    """Say how often the mix takes each document.

    Returns every row of ``docs`` as the struct ``document``, with ``size``,
    ``source_size``, ``target`` and ``copies``; columns of ``docs`` cannot
    clash with these. Each source's copies add up to its target except for a
    remainder smaller than most documents. A NULL source is a source of its
    own. Rows that agree in id and size share one draw, so repeated rows are
    taken together. Documents without words get the whole copies only.

    ``preference`` multiplies a document's odds of one more copy against
    others of its source; by default it is the fourth root of ``size + 1``.
    NULL and values below 0.001 count as 0.001.
    """
    chance = (F.shiftrightunsigned(F.xxhash64(id_col, size, F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    own = F.sqrt(F.sqrt(size + 1)) if preference is None else preference
    odds = chance / (1 - chance) / F.greatest(F.coalesce(own, F.lit(0.0)), F.lit(0.001))
    # Odds as a number between 0 and 1 again, so that ranks can be cut into slices.
    draw = odds / (1 + odds)
    rows = docs.select(F.struct("*").alias("document"), F.col(source_col).alias("source"), size.alias("size"), draw.alias("draw"))
    narrow = written(rows.select("source", "size", "draw"), "mix-sizes")
    # Written out, the few rows per source have a known size, and Spark can choose to broadcast them.
    cuts = written(_cuts(narrow, source_targets(narrow, weights, share, max_copies)), "mix-cuts")
    rank = _rank(F.col("draw"), F.col("part"))
    extra = F.coalesce((rank <= F.col("cut")) | (rank == F.col("last")), F.lit(False)).cast("int")
    return _join_sources(rows, cuts).select("document", "size", "source_size", "target", (F.col("whole") + extra).alias("copies"))


def mix_sources(docs: DataFrame, size: Column, **options) -> DataFrame:
    """Return the mix itself: each row of ``docs`` as often as ``with_copies`` says."""
    taken = with_copies(docs, size, **options).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def _rank(draw: Column, part: Column) -> Column:
    """Odds of the draw over the odds of inclusion; NULL where no copy is left to chance."""
    return F.when(part > 0, draw / (1 - draw) * ((1 - part) / part))


def _join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    named = sources.withColumnRenamed("source", "of_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")


def _cuts(narrow: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source its whole copies, and the ranks up to which one more is taken."""
    average = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(average + 1e-12).cast("int")
    sources = targets.withColumns({"whole": whole, "part": F.greatest(average - whole, F.lit(0.0))})
    sources = sources.withColumn("open", F.col("target") - F.col("whole") * F.col("source_size"))

    piece = F.floor(F.col("draw") * SLICES)  # ranks rise with the draw within a source
    by_piece = narrow.groupBy("source", piece.alias("piece")).agg(F.sum("size").alias("words"))
    up_to = F.sum("words").over(Window.partitionBy("source").orderBy("piece"))
    reached = (
        _join_sources(by_piece.withColumn("up_to", up_to), sources)
        .where("part > 0 and up_to > open and up_to - words <= open")
        .select("source", F.col("piece").alias("last_piece"), (F.col("open") - F.col("up_to") + F.col("words")).alias("room"))
    )
    edge = _join_sources(narrow.withColumn("piece", piece), reached).where("piece = last_piece")
    running = F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    within = edge.withColumn("fits", running <= F.col("room"))
    filled = within.groupBy("source").agg(
        F.max(F.when(F.col("fits"), F.col("draw"))).alias("cut_draw"),
        F.min("last_piece").alias("last_piece"),
        (F.min("room") - F.coalesce(F.sum(F.when(F.col("fits"), F.col("size"))), F.lit(0))).alias("gap"),
    ).withColumn("cut_draw", F.coalesce("cut_draw", F.col("last_piece") / SLICES))
    # One more document, the one that fits the remaining gap best.
    miss = F.abs(F.col("size") - F.col("gap"))
    last = _join_sources(narrow, filled).where(F.col("draw") > F.col("cut_draw")).where(miss < F.col("gap"))
    last = last.groupBy("source").agg(F.min_by("draw", F.struct(miss, "draw")).alias("last_draw"))
    joined = _join_sources_left(_join_sources_left(sources, filled.select("source", "cut_draw")), last)
    return joined.select(
        "source", "source_size", "target", "whole", "part",
        _rank(F.col("cut_draw"), F.col("part")).alias("cut"), _rank(F.col("last_draw"), F.col("part")).alias("last"),
    )


def _join_sources_left(sources: DataFrame, more: DataFrame) -> DataFrame:
    named = more.withColumnRenamed("source", "of_source")
    return sources.join(named, F.col("source").eqNullSafe(F.col("of_source")), "left").drop("of_source")
