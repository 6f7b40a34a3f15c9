"""Remove byte strings that an earlier document already holds, by merging sorted suffixes.

Any two copies of a string of ``size`` bytes agree on one place inside it, the
one with the smallest hash (its anchor). So instead of all suffixes only those
that start at anchors are sorted, each with the bytes to its left, and of those
only the ones whose first bytes occur in other documents too.

Tasks sort their suffixes and send them as front-coded runs: the length shared
with the suffix before, and the rest. The receiving task merges the runs with a
loser tree that remembers shared lengths and compares bytes only beyond them.
Equal suffixes of one task travel as one, so a passage held by a third of all
documents costs one entry per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.tables import common_slots
from claimlens.llm.text_blocks import BYTE_CODES, TextBlock, anchors, blocks, window_hashes

REPEATED_BYTES = 50
#: Bytes that decide where an anchor lies.
SEED_BYTES = 16
#: A seed is common if so many of the sampled documents hold it.
COMMON_SAMPLE, COMMON_COUNT = 2_000, 5
#: Slots, as a power of 2, in which common seeds are marked; anchors avoid those.
COMMON_BITS = 22
#: Documents for each bucket of suffixes that are merged together.
BUCKET_DOCUMENTS, MIN_BUCKETS = 1_000, 16
#: Suffixes that a task sorts at a time.
RUN_SUFFIXES = 400_000
#: Bytes of text in each part of the documents whose finds are put together at a time.
PART_BYTES = 20_000_000
#: Finds that a task holds before it sends them on.
HELD_FINDS = 1 << 20


class Suffixes:
    """Geometry of a suffix: ``size`` bytes from its anchor on, then up to ``left`` bytes before it, backwards."""

    def __init__(self, size: int) -> None:
        self.size, self.left = size, size - SEED_BYTES
        self.width = self.size + self.left


def remove_repeated_bytes(docs: DataFrame, size: int = REPEATED_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return each document's bytes without the strings of earlier documents.

    A byte goes when a string of ``size`` bytes covers it that also starts in
    a document with a smaller id. Strings are judged on the input and never
    cross documents. Ids are whole numbers.

    Returns ``id_col``, ``kept`` (binary; a cut can split a character),
    ``n_bytes``, ``n_removed`` and ``n_spans``, the number of unbroken cuts.
    NULL and empty texts give no bytes and zeros. A row without an id keeps its
    bytes and counts for no other row; rows that share an id count as one
    document. Other columns are ignored.
    """
    if size < 2 * SEED_BYTES:
        raise ValueError(f"size must be at least {2 * SEED_BYTES} bytes")
    shape = Suffixes(size)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    common = texts.sparkSession.sparkContext.broadcast(np.packbits(_common_seeds(texts)))
    # Enough buckets that one fits in a task, however many documents there are.
    n_texts, n_bytes = texts.select(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    buckets, parts = max(MIN_BUCKETS, n_texts // BUCKET_DOCUMENTS), max(MIN_BUCKETS, n_bytes // PART_BYTES)

    find = lambda block: _anchors(block, shape, np.unpackbits(common.value).view(bool))
    asked = texts.mapInArrow(_ask(find, buckets), "bucket int, repeated boolean, seeds binary, ids binary")
    seeded = _with(texts, _by_document(asked, _answer, parts))
    runs = seeded.mapInArrow(_sorted_runs(find, shape, buckets), "bucket int, shared binary, rest binary, holders binary, ids binary, starts binary")
    kept = _with(texts, _by_document(runs, _merge_runs(shape), parts)).mapInArrow(_cut, "id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    return kept.withColumnRenamed("id", id_col)


def _with(texts: DataFrame, found: DataFrame) -> DataFrame:
    """Attach what was found for each document. A left join each time lets Spark shuffle the texts once."""
    return texts.join(found, "id", "left")


def _by_document(rows: DataFrame, work: Callable[[list[dict]], tuple[np.ndarray, np.ndarray]], parts: int) -> DataFrame:
    """Bring the rows of each bucket together and return what ``work`` finds in them, in one row for each document.

    A document has finds in many buckets. They travel packed by part of the
    documents, since a row for each document and task would make the rows grow
    with both.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for bucket in _groups(batches, "bucket"):
            held.append(work(bucket))
            n += len(held[-1][0])
            if n > HELD_FINDS:
                yield _packed(held, parts)
                held, n = [], 0
        if n:
            yield _packed(held, parts)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_per_document, _groups(batches, "part"))

    together = lambda rows, key: rows.repartition(key).sortWithinPartitions(key)
    packed = together(rows, "bucket").mapInArrow(find, "part int, ids binary, counts binary, found binary")
    return together(packed, "part").mapInArrow(gather, "id bigint, found binary")


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[list[dict]]:
    each = (row for batch in batches for row in batch.to_pylist())
    return (list(group) for _, group in groupby(each, key=lambda row: row[key]))


def _cut_at(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.array([piece.tobytes() for piece in np.split(values, starts[1:])], pa.binary())


def _packed(held: list[tuple[np.ndarray, np.ndarray]], parts: int) -> pa.RecordBatch:
    """A row for each part of the documents: their ids, how many finds each one has, and the finds."""
    ids, found = (np.concatenate(values) for values in zip(*held, strict=True))
    # Mixed first, so that ids with even steps between them spread over all parts.
    part = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)
    order = np.lexsort((ids, part))
    ids, found, part = ids[order], found[order], part[order]
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    names, starts = np.unique(part[first], return_index=True)
    counts = np.diff(np.append(first, len(ids))).astype(np.uint32)
    columns = [names.astype(np.int32), _cut_at(ids[first], starts), _cut_at(counts, starts), _cut_at(found, first[starts])]
    return pa.record_batch(columns, names=["part", "ids", "counts", "found"])


def _per_document(rows: list[dict]) -> pa.RecordBatch:
    """Put the finds of each document of a part together."""
    ids, counts, found = (b"".join(row[name] for row in rows) for name in ("ids", "counts", "found"))
    ids = np.repeat(np.frombuffer(ids, np.int64), np.frombuffer(counts, np.uint32))
    order = np.argsort(ids, kind="stable")
    ids, found = ids[order], np.frombuffer(found, f"V{len(found) // len(ids)}")[order]
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    return pa.record_batch([pa.array(ids[first]), _cut_at(found, first)], names=["id", "found"])


def _common_seeds(texts: DataFrame) -> np.ndarray:
    """Mark the hash slots of seeds that many documents hold. Any marks give right results."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                slots = (window_hashes(BYTE_CODES[block.data], SEED_BYTES) >> np.uint64(64 - COMMON_BITS)).astype(np.int64)
                text = np.repeat(np.arange(len(block)), np.diff(block.bounds))
                each = np.unique(slots + (text << COMMON_BITS))  # once for each document
                yield pa.record_batch([(each & ((1 << COMMON_BITS) - 1)).astype(np.int32)], names=["slot"])

    marks = np.zeros(1 << COMMON_BITS, dtype=bool)
    marks[common_slots(lambda sample: sample.select("text").mapInArrow(run, "slot int"), texts, COMMON_SAMPLE, COMMON_COUNT)] = True
    return marks


def _anchors(block: TextBlock, shape: Suffixes, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the block's anchors lie, their text and a 63-bit hash of their seed."""
    hashes = window_hashes(BYTE_CODES[block.data], SEED_BYTES)
    rank = (hashes >> np.uint64(1)) | (common[hashes >> np.uint64(64 - COMMON_BITS)].astype(np.uint64) << np.uint64(63))
    places = np.flatnonzero(anchors(rank, shape.left + 1))
    text = np.searchsorted(block.bounds, places, "right") - 1
    whole = (places + SEED_BYTES <= block.bounds[text + 1]) & (np.diff(block.bounds)[text] >= shape.size)
    return places[whole], text[whole], hashes[places[whole]]


def _seeds(batch: pa.RecordBatch, find: Callable) -> tuple[np.ndarray, np.ndarray]:
    """The distinct seeds of each document of a batch, by seed and then by id."""
    ids = batch["id"].to_numpy(zero_copy_only=False) if not batch["id"].null_count else batch["id"].fill_null(0).to_numpy()
    valid = batch["id"].is_valid().to_numpy(zero_copy_only=False)
    found = [(seeds, text + block.first) for block in blocks(batch["text"]) for _, text, seeds in [find(block)]]
    seeds, rows = (np.concatenate(part) for part in zip(*found, strict=True)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    seeds, owners = seeds[valid[rows]], ids[rows[valid[rows]]]
    order = np.lexsort((owners, seeds))
    seeds, owners = seeds[order], owners[order]
    new = np.ones(len(seeds), dtype=bool)
    new[1:] = (seeds[1:] != seeds[:-1]) | (owners[1:] != owners[:-1])
    return seeds[new], owners[new]


def _ask(find: Callable, buckets: int):
    """Send each seed of a batch to its bucket once, for the first document that holds it.

    Seeds that several documents of the batch hold are repeated already. They
    are passed on for all those documents in one row, so that a seed held by
    very many documents never fills a bucket.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds, ids = _seeds(batch, find)
            if not len(seeds):
                continue
            first = np.append(True, seeds[1:] != seeds[:-1])
            repeated = ~first | ~np.append(first[1:], True)
            asked, asking = seeds[first], ids[first]
            bucket = (asked % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            names, starts = np.unique(bucket[order], return_index=True)
            cut = lambda values: [part.tobytes() for part in np.split(values[order], starts[1:])]
            rows = [
                np.append(names, ids[0] % buckets).astype(np.int32),
                np.arange(len(names) + 1) == len(names),
                pa.array([*cut(_short(asked)), _short(seeds[repeated]).tobytes()], pa.binary()),
                pa.array([*cut(asking), ids[repeated].tobytes()], pa.binary()),
            ]
            yield pa.record_batch(rows, names=["bucket", "repeated", "seeds", "ids"])

    return run


def _short(seeds: np.ndarray) -> np.ndarray:
    return (seeds >> np.uint64(32)).astype(np.uint32)


def _answer(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """The repeated seeds of documents: those that several batches ask for, and those known before."""

    def joined(name: str, kind: type, repeated: bool) -> np.ndarray:
        return np.frombuffer(b"".join(row[name] for row in rows if row["repeated"] == repeated), kind)

    seeds, ids = joined("seeds", np.uint32, False), joined("ids", np.int64, False)
    order = np.argsort(seeds, kind="stable")
    seeds, ids = seeds[order], ids[order]
    same = seeds[1:] == seeds[:-1]
    shared = np.append(same, False) | np.append(False, same) if len(seeds) else np.zeros(0, bool)
    return np.concatenate([ids[shared], joined("ids", np.int64, True)]), np.concatenate([seeds[shared], joined("seeds", np.uint32, True)])


def _sorted_runs(find: Callable, shape: Suffixes, buckets: int):
    """Sort the suffixes whose seed is repeated, and front-code them by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for block in blocks(batch["text"]):
                found = batch["found"].slice(block.first, len(block))
                places, text, seeds = find(block)
                bounds = np.searchsorted(text, np.arange(len(block) + 1))
                chosen = np.zeros(len(places), dtype=bool)
                for i in np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False)):
                    part = slice(bounds[i], bounds[i + 1])
                    chosen[part] = np.isin(_short(seeds[part]), np.frombuffer(found[int(i)].as_py(), np.uint32))
                places, text = places[chosen], text[chosen]
                ids = batch["id"].slice(block.first, len(block)).fill_null(0).to_numpy()
                bucket = (seeds[chosen] % np.uint64(buckets)).astype(np.int32)
                held.append((_keys(block, shape, places, text), bucket, ids[text], places - block.bounds[text]))
                n += len(places)
                if n > RUN_SUFFIXES:
                    yield _front_coded(shape, *map(np.concatenate, zip(*held, strict=True)))
                    held, n = [], 0
        if n:
            yield _front_coded(shape, *map(np.concatenate, zip(*held, strict=True)))

    return run


def _keys(block: TextBlock, shape: Suffixes, places: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The bytes of each suffix as a row. Beyond its text stands 255, which no UTF-8 text holds."""
    at = places[:, None] + np.concatenate([np.arange(shape.size), -1 - np.arange(shape.left)])
    inside = (at >= block.bounds[text][:, None]) & (at < block.bounds[text + 1][:, None])
    return np.where(inside, block.data[np.clip(at, 0, max(len(block.data) - 1, 0))], np.uint8(255)) if len(places) else np.zeros(at.shape, np.uint8)


def _front_coded(shape: Suffixes, keys: np.ndarray, bucket: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(ids, kind="stable")
    order = order[np.argsort(keys[order].view(f"V{shape.width}").ravel(), kind="stable")]
    order = order[np.argsort(bucket[order], kind="stable")]
    keys, bucket, ids, starts = keys[order], bucket[order], ids[order], starts[order]
    equal = keys[1:] == keys[:-1]
    shared = np.concatenate([[0], np.where(equal.all(1), shape.width, equal.argmin(1))])
    shared[1:][bucket[1:] != bucket[:-1]] = 0
    new = shared < shape.width
    first = np.flatnonzero(new)
    holders = np.diff(np.append(first, len(keys))).astype(np.uint32)
    names, of_bucket = np.unique(bucket, return_index=True)
    entry = np.searchsorted(first, of_bucket)
    lengths = shared[first]
    rest_mask = np.arange(shape.width) >= lengths[:, None]
    rest = keys[first][rest_mask]
    rest_at = np.concatenate([[0], np.cumsum(shape.width - lengths)])[entry]
    cut = lambda values, where: [part.tobytes() for part in np.split(values, where[1:])]
    packed = lambda values, where: [pa.compress(part, "zstd", asbytes=True) for part in cut(values, where)]
    columns = [cut(lengths.astype(np.uint8), entry), packed(rest, rest_at), cut(holders, entry), packed(ids, of_bucket), packed(starts, of_bucket)]
    return pa.record_batch([pa.array(names), *(pa.array(c, pa.binary()) for c in columns)], names=["bucket", "shared", "rest", "holders", "ids", "starts"])


def _decoded(run: dict, width: int) -> Iterator[tuple[int, int, int, int]]:
    """Each suffix of a run: its key as a number, the bytes shared with the one before, and its holders' range."""
    key = at = holder = 0
    rest = pa.decompress(run["rest"], len(run["shared"]) * width - sum(run["shared"]), "zstd", asbytes=True)
    for shared, holders in zip(run["shared"], np.frombuffer(run["holders"], np.uint32).tolist(), strict=True):
        bits = 8 * (width - shared)
        key = key >> bits << bits | int.from_bytes(rest[at : at + width - shared])
        at += width - shared
        yield key, shared, holder, holder + holders
        holder += holders


def merged(runs: list[Iterator[tuple]], width: int) -> Iterator[tuple[int, int, tuple]]:
    """Merge sorted runs with a loser tree that keeps common prefixes.

    Yields the number of the run, the bytes shared with the suffix yielded
    before, and the suffix. Each waiting suffix remembers how much it shares
    with the last winner. The one that shares more is smaller; only suffixes
    that share equally much are compared, beyond that length.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads = [next(run, None) for run in runs] + [None] * (size - len(runs))
    shares = [0] * size
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then remembers what it shares with the winner."""
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if shares[a] != shares[b]:
            return (a, b) if shares[a] > shares[b] else (b, a)
        differ = heads[a][0] ^ heads[b][0]
        winner, loser = (a, b) if heads[a][0] <= heads[b][0] else (b, a)
        shares[loser] = width - (differ.bit_length() + 7) // 8
        return winner, loser

    def build(node: int) -> int:
        if node >= size:
            return node - size
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1)
    while heads[winner] is not None:
        yield winner, shares[winner], heads[winner]
        heads[winner] = following = next(runs[winner], None)
        if following is not None:
            shares[winner] = following[1]
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _merge_runs(shape: Suffixes):
    def work(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        sizes = [8 * int(np.frombuffer(row["holders"], np.uint32).sum()) for row in rows]
        ids, starts = (
            np.concatenate([np.frombuffer(pa.decompress(row[name], size, "zstd"), np.int64) for row, size in zip(rows, sizes)])
            for name in ("ids", "starts")
        )
        offsets = np.cumsum([0, *sizes]) // 8
        cuts: list[tuple[int, int, int, int, int, int]] = []
        group: list[tuple[int, int, list[tuple[int, int]]]] = []
        before = None
        for run, shared, (key, _, low, high) in merged([_decoded(row, shape.width) for row in rows], shape.width):
            if shared < SEED_BYTES and group:
                _judge(group, shape, cuts)
                group = []
            at, end = int(offsets[run]) + low, int(offsets[run]) + high
            first = int(ids[at])  # holders of a suffix are in the order of their ids
            if group and key == before:
                group[-1] = key, min(group[-1][1], first), group[-1][2] + [(at, end)]
            else:
                group.append((key, first, [(at, end)]))
            before = key
        _judge(group, shape, cuts)
        return _spans(np.array(cuts, np.int64).reshape(-1, 6), ids, starts)

    return work


def _spans(cuts: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Turn cuts around suffixes into spans of documents. A cut holds for its first holder alone, or for all later ones."""
    at, end, first, for_first, before, after = cuts.T
    row = np.repeat(np.arange(len(cuts)), end - at)
    holder = np.arange(len(row)) - np.repeat(np.cumsum(end - at) - (end - at), end - at) + at[row]
    chosen = (ids[holder] == first[row]) == (for_first[row] == 1)
    row, holder = row[chosen], holder[chosen]
    return ids[holder], np.stack([starts[holder] - before[row], starts[holder] + after[row]], 1).astype(np.int32)


#: Up to this many suffixes with one seed are compared in pairs.
FEW_SUFFIXES = 12


def _judge(group: list[tuple[int, int, list[tuple[int, int]]]], shape: Suffixes, cuts: list) -> None:
    """Find what earlier documents hold around one seed.

    Documents after the first with the same suffix and left side lose all of
    it. The first one may still share a shorter stretch with another suffix.
    """
    size, left = shape.size, shape.left
    entries = []
    for key, first, parts in group:
        raw = key.to_bytes(shape.width)
        right_length, left_length = len(raw[:size].rstrip(b"\xff")), len(raw[size:].rstrip(b"\xff"))
        entries.append((first, key, right_length, left_length))
        if right_length + left_length >= size:
            cuts += [(at, end, first, 0, left_length, right_length) for at, end in parts]
    if len(entries) < 2:
        return
    reach = _reach_of_few(entries, size, left) if len(entries) <= FEW_SUFFIXES else _reach_of_many(entries, size, left)
    for i, (before, after) in reach.items():
        cuts += [(at, end, entries[i][0], 1, before, after) for at, end in group[i][2]]


def _reach_of_few(entries: list[tuple[int, int, int, int]], size: int, left: int) -> dict[int, tuple[int, int]]:
    """How far each suffix agrees with one of an earlier document, to the left and right of its start."""
    reach: dict[int, tuple[int, int]] = {}
    for i, (first, key, right_length, left_length) in enumerate(entries):
        before = after = 0
        for other_first, other, other_right, other_left in entries:
            if other_first < first:
                differ = key ^ other
                right = min(size - ((differ >> 8 * left).bit_length() + 7) // 8, right_length, other_right)
                back = min(left - ((differ & ((1 << 8 * left) - 1)).bit_length() + 7) // 8, left_length, other_left)
                if right + back >= size:
                    before, after = max(before, back), max(after, right)
        if after:
            reach[i] = before, after
    return reach


def _reach_of_many(entries: list[tuple[int, int, int, int]], size: int, left: int) -> dict[int, tuple[int, int]]:
    """The same for many suffixes: look up each window around the seed instead of comparing all pairs."""
    raws = [key.to_bytes(size + left) for _, key, _, _ in entries]
    reach: dict[int, tuple[int, int]] = {}
    for before in range(left + 1):
        windows = [
            raw[: size - before] + raw[size : size + before] if right >= size - before and back >= before else None
            for raw, (_, _, right, back) in zip(raws, entries, strict=True)
        ]
        earliest: dict[bytes, int] = {}
        for window, (first, *_) in zip(windows, entries, strict=True):
            if window is not None and first < earliest.get(window, first + 1):
                earliest[window] = first
        for i, window in enumerate(windows):
            if window is not None and earliest[window] < entries[i][0]:
                reach[i] = before, reach.get(i, (0, size - before))[1]
    return reach


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            rows = []
            for i in range(len(block)):
                data = block.data[block.bounds[i] : block.bounds[i + 1]]
                found = batch["found"][block.first + i].as_py()
                gone = np.zeros(len(data), dtype=bool)
                if found:
                    spans = np.frombuffer(found, np.int32).reshape(-1, 2)
                    change = np.bincount(spans[:, 0], minlength=len(data) + 1) - np.bincount(spans[:, 1], minlength=len(data) + 1)
                    gone = np.cumsum(change[:-1]) > 0
                runs = int(gone[:1].sum() + (np.diff(gone.astype(np.int8)) > 0).sum())
                rows.append((data[~gone].tobytes() if runs else data.tobytes(), len(data), int(gone.sum()), runs))
            kept, *counts = zip(*rows, strict=True)
            yield pa.record_batch([batch["id"].slice(block.first, len(block)), pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in counts)], names=["id", "kept", "n_bytes", "n_removed", "n_spans"])
