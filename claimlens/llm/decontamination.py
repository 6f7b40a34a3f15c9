"""Find benchmark items in documents, also with some words changed.

Edit distance is slow to search for, Hamming distance is not. A random walk
over a word sequence (the CGK embedding) repeats or skips words by random bits
of the words themselves: two sequences a few edits apart fall back into step
soon after each edit, so their walks agree at most steps. Tables of a few
sampled steps then bring similar windows together, and the exact edit distance
decides.

The items are the fixed side: they are walked from every word and sent to all
tasks in blocks of limited size. The documents stay where they are; no row of
theirs is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.llm.text_blocks import LOWER_CODES, TextBlock, Words, blocks, mix

#: Share of an item's words that may be added, dropped or replaced.
MAX_EDITS = 0.2
#: Share of copies with ``MAX_EDITS`` that must be found, for items of any length.
RECALL = 0.99
SAMPLED_STEPS = 5
#: Short walks meet few edits.
MOST_STEPS = 8
#: Made-up copies, for each length, on which the recall is measured.
TRIALS = 1000
#: Classes of longer items are laid out like this one: they have more places to be found by.
LONGEST_LAYOUT = 64
#: Items sent to the tasks at a time.
ITEM_BLOCK = 20_000

_BETWEEN_WORDS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_PRESENT_BITS = 18
_PRESENT_SHIFT = np.uint64(64 - _PRESENT_BITS)
_PAD = np.uint64(0x5851F42D4C957F2D)


@dataclass
class LengthClass:
    """Items of ``size`` to ``2 * size - 1`` words, by the keys of their walks."""

    size: int
    stride: int  # documents are walked from every stride-th word, items from every one
    items: list[int]
    keys: list[np.ndarray]  # by table, ascending
    owners: list[np.ndarray]  # the item of each key
    offsets: list[np.ndarray]  # the item's word at which the walk began

    @cached_property
    def present(self) -> list[np.ndarray]:
        """For each table, the leading bits of its keys: most windows fail this quick test."""
        tables = np.zeros((len(self.keys), 1 << _PRESENT_BITS), dtype=bool)
        for table, keys in zip(tables, self.keys, strict=True):
            table[keys >> _PRESENT_SHIFT] = True
        return list(tables)


def _item_words(texts: pa.Array) -> list[np.ndarray]:
    out = []
    for block in blocks(texts):
        words = Words.of(block, _BETWEEN_WORDS)
        out += np.split(words.hashes(LOWER_CODES), words.bounds[1:-1])
    return out


def _steps(size: int) -> int:
    """Steps of a walk: so few that several walks fit into ``size`` words."""
    return max(1, min(size * 5 // 8, MOST_STEPS))


@cache
def _layout(size: int) -> tuple[int, int]:
    """The fewest tables, and with them the widest stride, that find ``RECALL`` of the copies with ``MAX_EDITS``."""
    random = np.random.default_rng(size)
    pad = np.full(size, _PAD)
    trials = []
    for length in range(size, min(2 * size, size + 5)):  # edits are whole words, so some lengths allow a larger share
        items = random.integers(1 << 63, size=(TRIALS, length), dtype=np.uint64)
        changed = random.permuted(np.tile(np.arange(length) < int(MAX_EDITS * length), (TRIALS, 1)), axis=1)
        copies = np.where(changed, random.integers(1 << 63, size=items.shape, dtype=np.uint64), items)
        places = np.arange(items.size).reshape(items.shape)
        inside = places[:, : length - _steps(size) + 1].ravel()
        walks = zip(_walks(np.concatenate([items.ravel(), pad]), inside, size), _walks(np.concatenate([copies.ravel(), pad]), places.ravel(), size))
        trials.append((walks, np.zeros(items.shape, dtype=bool)))

    def recall(stride: int) -> float:
        return min(np.mean([found[:, first::stride].any(1).mean() for first in range(stride)]) for _, found in trials)

    for tables in count(1):
        for walks, found in trials:
            of_items, of_copies = next(walks)
            found |= np.isin(of_copies, of_items).reshape(found.shape)
        if recall(1) >= RECALL:
            return next(stride for stride in range(size - _steps(size) + 1, 0, -1) if recall(stride) >= RECALL), tables


def _walks(words: np.ndarray, starts: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For one table after the other, a key per start: sampled steps of a walk over the words from there.

    ``words`` must end with at least ``size`` padding words.
    """
    steps = _steps(size)
    for table in count():
        random = np.random.default_rng([size, table])
        sampled = set(random.choice(steps, min(SAMPLED_STEPS, steps), replace=False).tolist())
        moves = mix(words ^ np.uint64(random.integers(1 << 63)))
        at, keys = starts.copy(), np.zeros(len(starts), dtype=np.uint64)
        for step in range(max(sampled) + 1):
            if step in sampled:
                keys = keys * np.uint64(0x9E3779B97F4A7C15) + words[at]
            at += ((moves[at] >> np.uint64(step % 64)) & np.uint64(1)).astype(np.int64)
        yield mix(keys)


def _index(items: list[np.ndarray]) -> list[LengthClass]:
    classes = []
    sizes = np.array([1 << int(len(w)).bit_length() >> 1 for w in items])
    for size in np.unique(sizes[sizes > 0]).tolist():
        members = np.flatnonzero(sizes == size)
        stride, tables = _layout(min(size, LONGEST_LAYOUT))
        keys, owners, offsets = [[] for _ in range(tables)], [], []
        for item in members:
            starts = np.arange(len(items[item]) - _steps(size) + 1)
            owners.append(np.full(len(starts), item))
            offsets.append(starts)
            padded = np.concatenate([items[item], np.full(size, _PAD)])
            for table, found in zip(keys, _walks(padded, starts, size)):
                table.append(found)
        merged = [np.concatenate(k) for k in keys]
        orders = [np.argsort(k, kind="stable") for k in merged]
        owner, offset = np.concatenate(owners), np.concatenate(offsets)
        classes.append(LengthClass(size, stride, members.tolist(), [k[o] for k, o in zip(merged, orders, strict=True)], [owner[o] for o in orders], [offset[o] for o in orders]))
    return classes


def _edits(item: np.ndarray, part: np.ndarray) -> tuple[int, int, int]:
    """Fewest edits between the item and any stretch of ``part``, and that stretch."""
    columns = np.arange(len(part) + 1)
    row, begin = np.zeros(len(part) + 1, dtype=np.int64), columns.copy()
    for i, word in enumerate(item, 1):
        drop, swap = row + 1, row[:-1] + (part != word)
        best, origin = drop, begin.copy()
        better = swap < best[1:]
        best[1:][better], origin[1:][better] = swap[better], begin[:-1][better]
        # Added words: carry the best value to the right, one edit a word.
        lead = np.minimum.accumulate((best - columns) * len(columns) + columns)
        source = lead % len(columns)
        row, begin = best[source] + columns - source, origin[source]
    end = int(row.argmin())
    return int(row[end]), int(begin[end]), end


def _matches(block: TextBlock, items: list[np.ndarray], classes: list[LengthClass], vocabulary: ItemWords) -> Iterator[tuple[int, int, int, int, int]]:
    """Text, item, edits and byte span of each item found in a text."""
    lengths = np.array(list(map(len, items)))
    words = Words.of(block, _BETWEEN_WORDS)
    hashes = words.hashes(LOWER_CODES)
    for group in classes:
        padded = np.concatenate([hashes, np.full(group.size, _PAD)])
        starts = np.arange(0, len(hashes), group.stride)
        found = []
        for table, keys in zip(range(len(group.keys)), _walks(padded, starts, group.size)):
            hit = np.flatnonzero(group.present[table][keys >> _PRESENT_SHIFT])
            low, high = np.searchsorted(group.keys[table], keys[hit], "left"), np.searchsorted(group.keys[table], keys[hit], "right")
            counts = high - low
            entry = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            found.append((np.repeat(starts[hit], counts) - group.offsets[table][entry]) * len(items) + group.owners[table][entry])
        begins, owners = np.divmod(np.unique(np.concatenate(found)), len(items))
        pairs = vocabulary.likely(np.column_stack([owners, begins]), hashes, lengths)
        # An item may begin before its text does, so the texts at its first, middle and last word are looked at.
        shifts = lengths[pairs[:, 0], None] * [0, 1, 2] // 2 - [0, 0, 1]
        texts = words.text[np.clip(pairs[:, 1:] + shifts, 0, len(hashes) - 1)] if len(pairs) else shifts
        places = np.unique(np.concatenate([np.column_stack([texts[:, i], pairs]) for i in range(3)]), axis=0)
        # Neighbouring windows of one text and item are searched together.
        near = (np.diff(places[:, :2], axis=0) == 0).all(1) & (np.diff(places[:, 2]) <= lengths[places[1:, 1]])
        seen: dict[tuple[int, int], tuple[int, int, int]] = {}
        for run in np.split(places, np.flatnonzero(~near) + 1) if len(places) else []:
            text, item, begin = run[0].tolist()
            allowed = int(MAX_EDITS * lengths[item])
            first = max(begin - allowed, words.bounds[text])
            last = min(int(run[-1, 2]) + lengths[item] + allowed, words.bounds[text + 1])
            edits, start, end = _edits(items[item], hashes[first:last])
            if edits <= allowed and edits < seen.get((text, item), (lengths[item],))[0]:
                seen[text, item] = edits, words.starts[first + start], words.ends[first + end - 1]
        for (text, item), (edits, start, end) in seen.items():
            yield text, item, edits, start - block.bounds[text], end - block.bounds[text]


@dataclass
class ItemWords:
    """A quick test whether a word occurs in an item; it errs on the side of yes."""

    present: np.ndarray
    shift: np.uint64

    @classmethod
    def of(cls, items: list[np.ndarray]) -> ItemWords:
        bits = max(16, int(8 * sum(map(len, items))).bit_length())
        table = cls(np.zeros(1 << bits, dtype=bool), np.uint64(64 - bits))
        for item, words in enumerate(items):
            table.present[table._slot(np.full(1, item, np.uint64), words)] = True
        return table

    def _slot(self, item: np.ndarray, words: np.ndarray) -> np.ndarray:
        return mix(words ^ (item * _PAD)) >> self.shift

    def likely(self, pairs: np.ndarray, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Keep the windows that hold enough of the item's words to be within its edits."""
        size = lengths[pairs[:, 0]]
        allowed = (MAX_EDITS * size).astype(np.int64)
        held = np.zeros(len(pairs), dtype=np.int64)
        for step in range(int((size + 2 * allowed).max(initial=0))):
            at = pairs[:, 1] - allowed + step
            inside = (step < size + 2 * allowed) & (at >= 0) & (at < len(hashes))
            held[inside] += self.present[self._slot(pairs[inside, 0].astype(np.uint64), hashes[at[inside]])]
        return pairs[held >= size - allowed]


def find_items(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Find the items whose words lie in a document within ``MAX_EDITS`` edits.

    Words are runs of letters and digits, ASCII case ignored. Returns one row
    per document row and item found: ``id_col``, ``item_id``, ``edits`` and the
    byte span ``start`` to ``end`` of the closest place. NULL or wordless
    texts and items match nothing; repeated items are found each by
    themselves; other columns are ignored.
    """
    spark = docs.sparkSession
    known = items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).where("text is not null")
    n_blocks = max(1, -(-known.count() // ITEM_BLOCK))
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([narrow.schema["id"], *T._parse_datatype_string("item_id bigint, edits int, start bigint, end bigint").fields])

    def search(part: int) -> DataFrame:
        table = known.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == part).toArrow()
        words = _item_words(table["text"].combine_chunks()) if len(table) else []
        shared = spark.sparkContext.broadcast((table["item_id"].to_pylist(), words, _index(words), ItemWords.of(words)))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, *index = shared.value
            for batch in batches:
                ids, texts = batch.columns
                for block in blocks(texts):
                    rows = np.array(list(_matches(block, *index)), dtype=np.int64).reshape(-1, 5)
                    columns = [ids.take(pa.array(rows[:, 0] + block.first)), pa.array([names[i] for i in rows[:, 1]], pa.int64()), pa.array(rows[:, 2].astype(np.int32)), pa.array(rows[:, 3]), pa.array(rows[:, 4])]
                    yield pa.record_batch(columns, names=schema.names)

        return narrow.mapInArrow(run, schema)

    return reduce(DataFrame.unionAll, map(search, range(n_blocks))).withColumnRenamed("id", id_col)
