"""Per-document counts that quality rules judge: symbols, repeated lines, repeated word runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.llm.text_blocks import TextBlock, Words, blocks, covered, mix, window_hashes

REPEAT_WORDS = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_upper", "n_marks", "n_lines", "n_dup_lines", "n_repeat_words")

_LINE_BREAK = np.zeros(256, dtype=bool)
_LINE_BREAK[10] = True


def _of(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


_SYMBOLS = _of(b"#*$%&|<>")
_UPPER = _of(bytes(range(65, 91)))
_MARKS = _of(b"!?")
_CHARACTER_START = np.array([b & 0xC0 != 0x80 for b in range(256)]) & ~_of(b" \t\n\v\f\r")


def rule_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count, over each whole text, what the quality rules look at.

    Returns ``id_col`` and the columns of ``STATISTICS``: words, their code
    points, characters of ``#*$%&|<>``, ASCII capitals, ``!`` and ``?``, lines
    that hold a word, those equal to an earlier line, and words inside a
    5-word run found at least twice in the text. NULL and empty texts count
    zero everywhere. Repeated ids stay separate rows; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for block in blocks(texts):
                yield pa.record_batch([ids.slice(block.first, len(block)), *map(pa.array, _counts(block))], names=["id", *STATISTICS])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([narrow.schema["id"], *(T.StructField(name, T.LongType()) for name in STATISTICS)])
    return narrow.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def _counts(block: TextBlock) -> list[np.ndarray]:
    words = block.words
    lines = Words.of(block, _LINE_BREAK)
    worded = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    repeated_line = ~_first_in_text(lines.hashes(), lines.text) & worded
    windows = np.flatnonzero(words.complete(REPEAT_WORDS))
    repeated = windows[_repeated_in_text(window_hashes(words.hashes(), REPEAT_WORDS)[windows], words.text[windows])]
    repeated_word = covered(repeated, REPEAT_WORDS, len(words))
    per_byte = [_total(table[block.data], block.bounds) for table in (_CHARACTER_START, _SYMBOLS, _UPPER, _MARKS)]
    per_line = [_total(marked, lines.bounds) for marked in (worded, repeated_line)]
    return [np.diff(words.bounds), *per_byte, *per_line, _total(repeated_word, words.bounds)]


def _total(marked: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marked)])[bounds])


def _sorted_by_text(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    return order, keys[1:] == keys[:-1]


def _first_in_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    order, same = _sorted_by_text(hashes, text)
    first = np.ones(len(hashes), dtype=bool)
    first[order[1:][same]] = False
    return first


def _repeated_in_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    order, same = _sorted_by_text(hashes, text)
    out = np.zeros(len(hashes), dtype=bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out
