"""Grouping of spelling variants: words one edit apart, the rare one hung on the frequent one.

Words that differ by one inserted, deleted or replaced character agree outside
one third of the shorter word. So each word is filed under what surrounds each
of its thirds, and near words always meet in one such list. A list is sorted by
its middle parts. All its words are then compared with it at once, character by
character: rows of the banded edit matrix are computed once for each shared
prefix and serve every word behind it, and all words behind a prefix that is
already more than one edit away are skipped together.

Lists hold only words that agree in two thirds of their letters, so they stay
short however many words there are. Nothing but words and counts is shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.tables import written

MIN_LENGTH = 7
MIN_COUNT = 2
#: A word is taken for a variant of a near word that is this many times as frequent.
TIMES_AS_FREQUENT = 10

THIRDS = 3
# Counts held in a task before they are passed on, and comparisons made at once.
HELD_WORDS = 400_000
HELD_PAIRS = 1 << 20

_LETTERS = [*range(65, 91), *range(97, 123), *range(0xC0, 0x100)]
_LOWERED = bytes((b + 32 if 65 <= b <= 90 else b) if b in _LETTERS else 32 for b in range(256))


def letter_runs(text: str) -> list[bytes]:
    """Runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) in order, A-Z lowered, one byte a letter."""
    return text.encode("latin-1", "replace").translate(_LOWERED).split()


def count_words(docs: DataFrame, text_column: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """``(word, n)`` for every run of at least ``min_length`` letters in the texts.

    NULL and empty texts hold no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(word for word in letter_runs(text.as_py() or "") if len(word) >= min_length)
                if len(counts) >= HELD_WORDS:
                    yield _counted(counts)
                    counts = Counter()
        yield _counted(counts)

    return (
        docs.select(F.col(text_column).alias("text"))
        .mapInArrow(run, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def _counted(counts: dict[bytes, int]) -> pa.RecordBatch:
    words = pa.array([word.decode("latin-1") for word in counts], pa.string())
    return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])


def group_variants(counts: DataFrame, times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """Hang each word of ``(word, n)`` on its most frequent near word, if that is ``times`` as frequent.

    Words are distinct and have at least 3 letters up to U+FFFF. Returns
    ``word``, ``form`` (that near word, the smallest on a tie, or NULL),
    ``root`` (the end of the chain of forms, the word itself without one),
    ``n``, ``n_near`` (how many words are near) and ``form_n``.
    """
    words = written(counts.select("word", "n"), "counted-words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    frequent = -F.col("best.rank") >= times * F.col("n")
    judged = written(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("best.near")).alias("form"),
            F.when(frequent, -F.col("best.rank")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(judged.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Follow all forms to their ends; each round doubles the length of the steps."""
    steps = written(forms, "roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        joined = written(steps.join(onward, "root", "left"), "roots")
        steps = joined.select("word", F.coalesce("onward", "root").alias("root"))
        if joined.where("onward IS NOT NULL").isEmpty():
            return steps


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for all ordered pairs of words exactly one edit apart, each once."""
    filed = words.select("n", F.explode(_places(F.col("word"))).alias("place")).select("place.*", "n")
    lists = filed.repartition("length", "third", "before", "after").sortWithinPartitions("length", "third", "before", "after", "middle")
    return lists.mapInArrow(_compare_lists, "word string, near string, near_n long")


def _places(word: Column) -> Column:
    """A word's places in the lists for its own length, and in those for words one letter shorter."""
    places = []
    for shorter in (0, 1):
        length = F.char_length(word) - shorter
        for third in range(THIRDS):
            start = F.floor(length * third / THIRDS).cast("int")
            end = F.floor(length * (third + 1) / THIRDS).cast("int")
            places.append(
                F.struct(
                    length.alias("length"),
                    F.lit(third).alias("third"),
                    F.substring(word, F.lit(1), start).alias("before"),
                    F.substring(word, end + shorter + 1, length - end).alias("after"),
                    F.substring(word, start + 1, end - start + shorter).alias("middle"),
                    F.lit(shorter == 0).alias("asks"),
                )
            )
    return F.array(*places)


def _compare_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of each list; a list that a batch cuts in two waits for its rest."""
    waiting: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if waiting and _list_name(waiting[0]) != _list_name(table):
            yield from _near_pairs(pa.concat_tables(waiting))
            waiting = []
        last = int(_list_starts(table)[-1])
        if last:
            yield from _near_pairs(pa.concat_tables([*waiting, table.slice(0, last)]))
            waiting = []
        waiting.append(table.slice(last))
    if waiting:
        yield from _near_pairs(pa.concat_tables(waiting))


_LIST = ("length", "third", "before", "after")


def _list_name(table: pa.Table) -> tuple:
    return tuple(table.column(name)[0].as_py() for name in _LIST)


def _list_starts(table: pa.Table) -> np.ndarray:
    """Rows at which another list begins, the first row included."""
    new = np.zeros(len(table), dtype=bool)
    new[:1] = True
    for name in _LIST:
        column = table.column(name).combine_chunks()
        new[1:] |= pc.not_equal(column.slice(1), column.slice(0, len(column) - 1)).to_numpy(zero_copy_only=False)
    return np.flatnonzero(new)


class _SortedParts:
    """The middle parts of all lists below each other, as one array of characters."""

    def __init__(self, table: pa.Table):
        middle = table.column("middle")
        self.length = pc.utf8_length(middle).to_numpy().astype(np.int64)
        self.start = np.concatenate([[0], np.cumsum(self.length)])
        self.letters = np.frombuffer("".join(middle.to_pylist()).encode("utf-16-le"), dtype=np.uint16)
        self.letters = np.concatenate([self.letters, np.zeros(2, np.uint16)])
        self.new_list = np.zeros(len(table), dtype=bool)
        self.new_list[_list_starts(table)] = True
        self.shared = self._shared_prefixes()

    def letter(self, row: np.ndarray, at: int) -> np.ndarray:
        """Each row's letter number ``at``; 0 outside the part."""
        inside = (at >= 0) & (at < self.length[row])
        return np.where(inside, self.letters[np.where(inside, self.start[row] + at, 0)], 0)

    def _shared_prefixes(self) -> np.ndarray:
        """How many letters each part shares with the one above; -1 at the top of a list."""
        shared = np.where(self.new_list, -1, 0)
        rows, at = np.flatnonzero(~self.new_list), 0
        while len(rows):
            same = self.letter(rows, at)
            rows = rows[(same != 0) & (same == self.letter(rows - 1, at))]
            at += 1
            shared[rows] = at
        return shared


def _near_pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """All near pairs inside the lists of a table of whole lists."""
    starts = np.append(_list_starts(table), len(table))
    sizes = np.diff(starts)
    table = table.filter(pa.array(np.repeat(sizes > 1, sizes)))
    if not len(table):
        return
    parts = _SortedParts(table)
    tops = np.flatnonzero(parts.new_list)
    ends = np.append(tops[1:], len(table))
    asking = np.flatnonzero(table.column("asks").to_numpy())
    own = np.searchsorted(tops, asking, "right") - 1
    last_third = table.column("third").to_numpy() == THIRDS - 1
    words = pc.binary_join_element_wise(table.column("before"), table.column("middle"), table.column("after"), "").combine_chunks()
    counts = table.column("n").combine_chunks()
    # One edit opens at most a branch for each letter, so a part is never compared with more of a long list at once.
    block = np.cumsum(np.minimum(ends[own] - tops[own], 256)) // HELD_PAIRS
    for number in np.unique(block):
        chosen = block == number
        one, other = _scan(parts, asking[chosen], tops[own[chosen]], ends[own[chosen]], last_third)
        longer = parts.length[other] > parts.length[one]
        asked = pa.array(np.concatenate([one, other[longer]]))
        near = pa.array(np.concatenate([other, one[longer]]))
        yield pa.RecordBatch.from_arrays([words.take(asked), words.take(near), counts.take(near)], ["word", "near", "near_n"])


def _scan(
    parts: _SortedParts, asking: np.ndarray, top: np.ndarray, end: np.ndarray, last_third: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Walk the sorted lists for all asking parts at once; returns the pairs one edit apart.

    A range ``top:end`` holds parts that share their first ``depth`` letters.
    ``left``, ``here`` and ``right`` are the cells of the edit matrix in the row
    of that prefix, around the diagonal; 2 stands for anything beyond one edit.
    """
    left, here, right = (np.full(len(asking), v, dtype=np.int8) for v in (2, 0, 1))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    turning = np.arange(len(parts.length))
    depth = 0
    while len(asking):
        # A part that ends here is the first of its range.
        ended = parts.length[top] == depth
        size = parts.length[asking]
        cells = np.select([size == depth, size == depth - 1, size == depth + 1], [here, left, right], 2)
        hit = ended & (cells == 1)
        found.append((asking[hit], top[hit]))
        top = top + ended
        # Cut each range where the next letter changes.
        turning = turning[(parts.length[turning] > depth)]
        turns = turning[parts.shared[turning] <= depth]
        low, high = np.searchsorted(turns, top, "right"), np.searchsorted(turns, end)
        some = top < end
        pieces = np.where(some, 1 + np.maximum(high - low, 0), 0)
        source = np.repeat(np.arange(len(asking)), pieces)
        nth = np.arange(len(source)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        bounds = np.append(turns, len(parts.length))
        new_top = np.where(nth == 0, top[source], bounds[np.minimum(low[source] + nth - 1, len(turns))])
        new_end = np.where(nth == pieces[source] - 1, end[source], bounds[np.minimum(low[source] + nth, len(turns))])
        asking, letter = asking[source], parts.letter(new_top, depth)
        # The next row of the matrix, from the row above and the letter.
        a, b, c = left[source], here[source], right[source]
        new_left = np.minimum(b + 1, a + (parts.letter(asking, depth - 1) != letter))
        new_here = np.minimum(np.minimum(b + (parts.letter(asking, depth) != letter), c + 1), new_left + 1)
        new_right = np.minimum(c + (parts.letter(asking, depth + 1) != letter), new_here + 1)
        # A letter added behind all of a part belongs to the next third, which finds the pair itself.
        behind = (b == 0) & (parts.length[asking] == depth) & ~last_third[asking]
        keep = (np.minimum(np.minimum(new_left, new_here), new_right) <= 1) & ~behind
        asking, top, end = asking[keep], new_top[keep], new_end[keep]
        left, here, right = (np.minimum(v[keep], 2).astype(np.int8) for v in (new_left, new_here, new_right))
        depth += 1
    one, other = (np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))
    return one, other
