"""Link documents whose sets of word shingles are similar, exactly.

Two sets with a Jaccard similarity of 0.8 share several of the first shingles
of each, in any order that all sets follow; an index from those shingles to
their sets finds every pair. Relations between sets keep the work far below all
pairs:

- Index lists are cut into blocks of sets of similar size. Sets that link lie in
  the same or in neighbouring blocks; others are skipped unseen. Where in each
  set the first shared shingle stands bounds what the two can share at all, and
  a set with too many shingles of its own before those it shares leaves the lists
  before any comparison. So does one with too many that no other set left there
  holds at all; many edited copies of one text then cost no comparisons.
- Each set is first compared with the first set of its lists. Sets that are
  linked by that need no further answer. For two sets of different groups, the
  overlap of the sets they resemble, plus the few shingles in which they
  differ from those, bounds their own; most pairs are settled by that bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.llm.components import connected_components
from claimlens.llm.tables import common_slots, written
from claimlens.llm.text_blocks import LOWER_CODES, TextBlock, blocks, mix, window_hashes

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: A shingle is common if so many of the sampled documents hold it.
COMMON_SAMPLE, COMMON_COUNT = 5_000, 3
COMMON_BITS = 22
#: Linked sets share at least so many of their first shingles, or all that they share.
SHARED_FIRST = 8
#: So many of them are looked at between groups, where each one more admits sets that just miss the similarity.
SHARED_LATE = 2
#: Sets for each bucket of shingles that are counted together.
BUCKET_SETS, MIN_BUCKETS = 20_000, 16


def shingle_sets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, as hashes in ascending order, and where each text's begin.

    A text of fewer than ``SHINGLE_WORDS`` words is one shingle; one without words has none.
    """
    words = block.words
    hashes = words.hashes(LOWER_CODES)
    shingles = window_hashes(hashes, SHINGLE_WORDS)
    chosen = words.complete(SHINGLE_WORDS)
    counts = np.diff(words.bounds)
    for size in range(1, SHINGLE_WORDS):
        first = words.bounds[:-1][counts == size]
        shingles[first] = window_hashes(hashes, size)[first]
        chosen[first] = True
    text, shingles = words.text[chosen], shingles[chosen]
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(block) + 1))


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are linked by similar shingle sets.

    Two documents link when 100 times the size of their sets' intersection is
    at least ``SIMILAR_PERCENT`` times that of the union. Returns ``id_col``,
    ``n_shingles`` and ``component_id``, the smallest id that a document
    reaches by links. Documents without words have no shingles and link with
    nothing; rows without an id get a NULL component; rows that share an id
    count as one document. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = written(_signatures(texts, _common_shingles(texts)), "shingle-sets")
    # Equal sets are one class; its smallest id stands for it.
    same = ["n", "signature"]
    classes = sets.where("n > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("first"))
    shared = written(_shared_lists(sets.join(classes.select(F.col("first").alias("id")).distinct(), "id", "left_semi")), "shingle-lists")
    shared = written(_promising(shared), "shingle-lists")
    shared = written(_beyond_own(shared, _own_shingles(texts, shared.select("id").distinct())), "shingle-lists")
    full = written(_full_sets(texts, shared.select("id").distinct()), "shared-sets")

    answers = written(_overlaps(_nearest_leaders(shared), full), "overlaps")
    links = answers.where(_linked())
    groups = connected_components(links.select("a", "b"))
    late = written(_late_links(shared, links, groups, full), "late-links")
    copies = sets.join(classes, same).where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    component = connected_components(groups.select(F.col("component").alias("a"), F.col("id").alias("b")).unionByName(late).unionByName(copies))
    found = sets.select("id", F.col("n").alias("n_shingles")).join(component, "id", "left")
    return found.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def _similar(overlap: Column, n_a: Column, n_b: Column) -> Column:
    """``overlap`` reaches the similarity for sets of ``n_a`` and ``n_b`` shingles."""
    return 100 * overlap >= SIMILAR_PERCENT * (n_a + n_b - overlap)


def _linked() -> Column:
    return _similar(F.col("overlap"), F.col("n_a"), F.col("n_b"))


def _early(left: Column, n_a: Column, n_b: Column, first: int = SHARED_FIRST) -> Column:
    """Whether one of the ``first`` shingles that two linked sets share can stand where ``left`` are left."""
    return _similar(left + (first - 1), n_a, n_b)


def _shared_first(n_a: Column, n_b: Column, first: int = SHARED_FIRST) -> Column:
    """How many of their first shingles, up to ``first``, two sets share at least if they link."""
    return F.least(F.lit(first), F.ceil(F.greatest(n_a, n_b) * SIMILAR_PERCENT / 100))


def _can_link(n_a: Column, n_b: Column, first: int = SHARED_FIRST) -> Column:
    """Whether two sets can link: ``lists`` that they share, and ``most``, what is left of both at the first of them."""
    return _similar(F.col("most"), n_a, n_b) & (F.col("lists") >= _shared_first(n_a, n_b, first))


def _common_shingles(texts: DataFrame) -> np.ndarray:
    """Mark the hash slots of shingles that many documents hold, from a sample of documents.

    Sets list common shingles last, so that index lists stay short. Any marks
    give right results, since all sets follow the same ones.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                yield pa.record_batch([(shingle_sets(block)[0] >> np.uint64(64 - COMMON_BITS)).astype(np.int32)], names=["slot"])

    marks = np.zeros(1 << COMMON_BITS, dtype=bool)
    marks[common_slots(lambda sample: sample.select("text").mapInArrow(run, "slot int"), texts, COMMON_SAMPLE, COMMON_COUNT)] = True
    return marks


def _signatures(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """Each set's size, a signature of the whole set, and its first shingles."""
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(common))  # 2 ** COMMON_BITS bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            ids, texts = batch.columns
            for block in blocks(texts):
                shingles, bounds = shingle_sets(block)
                n = np.diff(bounds)
                text = np.repeat(np.arange(len(block)), n)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles ^ np.uint64(salt)))])[bounds] for salt in (1, 2)]
                signature = np.stack([np.diff(s) for s in sums], 1).astype("<u8").tobytes()
                order = np.lexsort((shingles, marks[shingles >> np.uint64(64 - COMMON_BITS)], text))
                # Fewer than n - first + SHARED_FIRST shingles in common are too few to link.
                first = np.minimum(n, n - -(-n * SIMILAR_PERCENT // 100) + SHARED_FIRST)
                chosen = np.arange(len(order)) - np.repeat(bounds[:-1], n) < np.repeat(first, n)
                prefixes = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(first)]), pa.int32()), pa.array(shingles[order][chosen].view(np.int64)))
                yield pa.record_batch(
                    [ids.slice(block.first, len(block)), pa.array(n), pa.array([signature[i : i + 16] for i in range(0, len(signature), 16)], pa.binary()), prefixes],
                    names=["id", "n", "signature", "prefix"],
                )

    return texts.mapInArrow(run, T.StructType([texts.schema["id"], *T._parse_datatype_string("n bigint, signature binary, prefix array<bigint>").fields]))


def _shared_lists(sets: DataFrame) -> DataFrame:
    """The index lists of at least two sets, each entry with the size of the list's smallest set."""
    entries = sets.select("id", F.col("n").cast("int").alias("n"), F.posexplode("prefix").alias("position", "shingle"))
    entries = entries.select("shingle", "id", "n", (F.col("n") - F.col("position")).alias("left"))
    whole = Window.partitionBy("shingle")
    ends = {"low": F.min("id").over(whole), "high": F.max("id").over(whole), "smallest": F.min("n").over(whole)}
    return entries.withColumns(ends).where("low < high").drop("low", "high")


def _promising(shared: DataFrame) -> DataFrame:
    """Keep the entries by which a set can link with another set of the list, with ``shares``, the most that it can share.

    A linked set is in at least k of the set's shared lists, for its first k
    shingles that both hold. The last of these stands no earlier than the set's
    k-th shared list, so k - 1 and what is left there bound what they share.
    """
    n = F.col("n")
    smallest = F.greatest("smallest", F.ceil(n * SIMILAR_PERCENT / 100))
    early = _early(F.col("left"), n, smallest)
    k = _shared_first(n, n).cast("int")
    lefts = shared.where(early).groupBy("id", "n").agg(F.sort_array(F.collect_list("left"), asc=False).alias("lefts"))
    most = lefts.where(F.size("lefts") >= k).select("id", (F.element_at("lefts", k) + k - 1).alias("shares"))
    return shared.where(early).join(most, "id").where(_similar(F.col("shares"), n, smallest))


def _own_shingles(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """How many shingles of each given document no other one holds, as ``own``, of the ``held`` ones that were counted.

    Each bucket receives a part of every set. Shingles are told apart by 32 bits
    there, so ``own`` can be too small by a few, but never too large.
    """
    buckets = max(MIN_BUCKETS, ids.count() // BUCKET_SETS)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for block in blocks(texts):
                shingles, bounds = shingle_sets(block)
                part = (shingles % np.uint64(buckets)).astype(np.int64) * len(block) + np.repeat(np.arange(len(block)), np.diff(bounds))
                order = np.argsort(part, kind="stable")
                part, first, held = np.unique(part[order], return_index=True, return_counts=True)
                bucket, at = np.unique(part // len(block), return_index=True)
                lists = lambda starts, values: pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), values)
                yield pa.record_batch(
                    [
                        pa.array(bucket, pa.int32()),
                        lists(at, ids.slice(block.first, len(block)).take(pa.array(part % len(block)))),
                        lists(at, pa.array(held, pa.int32())),
                        lists(first[at], pa.array((shingles[order] >> np.uint64(32)).astype(np.uint32).view(np.int32))),
                    ],
                    names=["bucket", "ids", "held", "shingles"],
                )

    def count(bucket: pa.Table) -> pa.Table:
        ids, held, shingles = (pc.list_flatten(bucket[name]) for name in ("ids", "held", "shingles"))
        sizes, shingles = held.to_numpy(), shingles.to_numpy()
        order = np.argsort(shingles)
        same = np.flatnonzero(np.diff(shingles[order]) == 0)
        alone = np.ones(len(shingles), dtype=np.int64)
        alone[order[same]] = alone[order[same + 1]] = 0
        return pa.table({"id": ids, "held": held, "own": pa.array(np.add.reduceat(alone, np.cumsum(sizes) - sizes), pa.int32())})

    kind = texts.schema["id"]
    columns = T._parse_datatype_string("held array<int>, shingles array<int>").fields
    parts = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("ids", T.ArrayType(kind.dataType)), *columns])
    counted = T.StructType([kind, *T._parse_datatype_string("held int, own int").fields])
    found = texts.join(ids, "id", "left_semi").mapInArrow(split, parts).groupBy("bucket").applyInArrow(count, counted)
    return found.groupBy("id").agg(F.sum("held").alias("held"), F.sum("own").alias("own"))


def _beyond_own(shared: DataFrame, own: DataFrame) -> DataFrame:
    """Keep the entries of sets that can still link when they share none of their own shingles."""
    n = F.col("n")
    # An id of several rows has more shingles counted than one of its sets has; nothing follows for those.
    others = F.when(F.col("held") == n, n - F.col("own")).otherwise(n)
    smallest = F.greatest("smallest", F.ceil(n * SIMILAR_PERCENT / 100))
    bound = shared.join(own, "id").withColumn("shares", F.least("shares", others))
    return bound.where(_similar(F.col("shares"), n, smallest)).drop("smallest", "held", "own")


def _nearest_leaders(shared: DataFrame) -> DataFrame:
    """Pair each set with the first set of most of its lists. Other pairs are looked at once groups are known."""
    leader = F.col("leader")
    entries = shared.withColumn("leader", F.min(F.struct("id", "n", "left")).over(Window.partitionBy("shingle")))
    lists = entries.where(leader["id"] != F.col("id")).groupBy("id", "n", leader["id"].alias("first"), leader["n"].alias("first_n")).agg(
        F.count("*").alias("lists"), F.max(F.least("left", leader["left"])).alias("most")
    ).where(_can_link(F.col("n"), F.col("first_n")))
    return lists.groupBy(F.col("id").alias("b")).agg(F.max_by("first", F.struct("lists", "first")).alias("a")).select("a", "b")


def _full_sets(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Whole shingle sets of the given documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for block in blocks(texts):
                shingles, bounds = shingle_sets(block)
                sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(shingles.view(np.int64)))
                yield pa.record_batch([ids.slice(block.first, len(block)), sets], names=["id", "shingles"])

    chosen = texts.join(ids, "id", "left_semi")
    return chosen.mapInArrow(run, T.StructType([texts.schema["id"], *T._parse_datatype_string("shingles array<bigint>").fields]))


def _overlaps(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """The exact intersection size of each pair of documents ``a`` and ``b``."""
    side = lambda name: full.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, *sets = batch.columns
            overlap = [len(np.intersect1d(x.values.to_numpy(), y.values.to_numpy(), assume_unique=True)) for x, y in zip(*sets, strict=True)]
            sizes = [pa.array([len(x) for x in s], pa.int64()) for s in sets]
            yield pa.record_batch([a, b, *sizes, pa.array(overlap, pa.int64())], names=["a", "b", "n_a", "n_b", "overlap"])

    joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b")
    return joined.mapInArrow(run, T.StructType([joined.schema["a"], joined.schema["b"], *T._parse_datatype_string("n_a bigint, n_b bigint, overlap bigint").fields]))


def _late_links(shared: DataFrame, links: DataFrame, groups: DataFrame, full: DataFrame) -> DataFrame:
    """Links between sets that the first sets of their lists have not joined yet."""
    # The set that each one resembles most, and how many of its shingles that one lacks.
    lacks = F.struct((F.col("n_b") - F.col("overlap")).alias("lacks"), F.col("a").alias("home"))
    homes = links.groupBy(F.col("b").alias("id")).agg(F.min(lacks).alias("near"))
    entries = shared.join(groups, "id", "left").join(homes, "id", "left").select(
        "shingle", "id", "n", "left",
        F.coalesce("component", "id").alias("component"),
        F.coalesce("near.home", "id").alias("home"),
        F.coalesce("near.lacks", F.lit(0)).alias("lacks"),
        "shares",
        F.floor(F.log(F.col("n").cast("double")) / np.log(100 / SIMILAR_PERCENT)).cast("int").alias("block"),
    )
    # Every pair to look at has a set outside the list's largest group, so that group's members never meet each other.
    groups = entries.groupBy("shingle", "component").count().groupBy("shingle").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("groups")
    )
    entries = entries.join(groups.where("groups > 1").drop("groups"), "shingle")
    side = lambda i: [F.struct("id", "n", "home", "lacks").alias(f"set_{i}"), *(F.col(c).alias(f"{c}_{i}") for c in ("id", "n", "left", "shares", "component"))]
    near = F.explode(F.array(F.col("block") - 1, "block", F.col("block") + 1)).alias("block")
    one = entries.where("component <> largest").select("shingle", near, *side(1))
    pairs = one.join(entries.select("shingle", "block", "largest", *side(2)), ["shingle", "block"])
    pairs = pairs.where("component_1 <> component_2 and (component_2 = largest or id_1 < id_2)")
    similar_size = 100 * F.least("n_1", "n_2") >= SIMILAR_PERCENT * F.greatest("n_1", "n_2")
    early = _early(F.least("left_1", "left_2"), F.col("n_1"), F.col("n_2"), SHARED_LATE)
    pairs = pairs.where(similar_size & early & _similar(F.least("shares_1", "shares_2"), F.col("n_1"), F.col("n_2")))
    pairs = pairs.groupBy(F.least("set_1", "set_2").alias("set_1"), F.greatest("set_1", "set_2").alias("set_2")).agg(
        F.count("*").alias("lists"), F.max(F.least("left_1", "left_2")).alias("most")
    ).where(_can_link(F.col("set_1.n"), F.col("set_2.n"), SHARED_LATE))
    pairs = pairs.select(*(F.col(f"set_{i}.{c}").alias(f"{c}_{i}") for i in (1, 2) for c in ("id", "n", "home", "lacks")))
    home_a, home_b = F.least("home_1", "home_2"), F.greatest("home_1", "home_2")
    pairs = written(pairs.withColumns({"a": home_a, "b": home_b}), "late-pairs")
    known = _overlaps(pairs.select("a", "b").distinct(), full)
    bound = pairs.join(known.select("a", "b", "overlap"), ["a", "b"]).withColumn("overlap", F.col("overlap") + F.col("lacks_1") + F.col("lacks_2"))
    open_pairs = bound.withColumns({"n_a": F.col("n_1"), "n_b": F.col("n_2")}).where(_linked())
    open_pairs = open_pairs.select(F.least("id_1", "id_2").alias("a"), F.greatest("id_1", "id_2").alias("b")).distinct()
    return _overlaps(open_pairs, full).where(_linked()).select("a", "b")
