"""Remove word passages that an earlier document already holds.

A passage is a window of ``size`` consecutive words. Windows of half that
length are compared first, and only those that repeat in another document are
extended to the full length, so most of the corpus is never compared at full
length. At the half length one window per stretch stands for its neighbours:
the one with the smallest hash, which any two copies of a passage agree on.

Each exchange moves hashes and document ids. Spark combines them before the
shuffle, so a passage held by a third of all documents costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.llm.text_blocks import TextBlock, anchors, blocks, covered, window_hashes

PASSAGE_WORDS = 50


def remove_repeated_passages(
    docs: DataFrame, size: int = PASSAGE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each document's text without the passages of earlier documents.

    A word goes when a window of ``size`` words covers it whose words also
    start in a document with a smaller id. Windows are judged on the input,
    not on what is left of it.

    Returns ``id_col``, ``text`` (the kept words joined by one space),
    ``n_words`` and ``n_removed``. NULL and empty texts give an empty text and
    zeros. A row without an id keeps its text and counts for no other row;
    rows that share an id count as one document. Other columns are ignored.
    """
    if size < 2:
        raise ValueError("size must be at least 2 words")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    half = size // 2
    seeds = _hash_rows(texts.withColumn("seeds", F.lit(None).cast("array<bigint>")), _seed_windows(half, size))
    extended = _hash_rows(_with_hashes(texts, _repeated(seeds), "seeds"), _extended_windows(half, size))
    repeated = _repeated(extended).where("id > first")
    kept = _with_hashes(texts, repeated, "windows").mapInArrow(
        _keep_words(size),
        T.StructType([texts.schema["id"], *T._parse_datatype_string("text string, n_words bigint, n_removed bigint").fields]),
    )
    return kept.withColumnRenamed("id", id_col)


def _repeated(rows: DataFrame) -> DataFrame:
    """Rows whose hash occurs in at least two documents, with the first of them."""
    spread = rows.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return rows.join(spread.select("hash", "first"), "hash")


def _with_hashes(texts: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """Attach each document's hashes. A left join each time lets Spark shuffle the texts once."""
    return texts.join(rows.groupBy("id").agg(F.collect_list("hash").alias(name)), "id", "left")


def _hash_rows(texts: DataFrame, windows: Callable[[TextBlock, pa.Array], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """One row per document and distinct hash of the windows chosen by ``windows``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, known = batch.columns
            for block in blocks(texts):
                text, hashes = windows(block, known.slice(block.first, len(block)))
                order = np.lexsort((hashes, text))
                text, hashes = text[order], hashes[order]
                new = np.ones(len(text), dtype=bool)
                new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
                out = pa.record_batch([hashes[new].view(np.int64), ids.take(pa.array(text[new] + block.first))], names=["hash", "id"])
                yield out.filter(out["id"].is_valid())

    schema = T.StructType([T.StructField("hash", T.LongType()), texts.schema["id"]])
    return texts.mapInArrow(run, schema)


def _seed_windows(half: int, size: int):
    def choose(block: TextBlock, _: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = block.words
        hashes = window_hashes(words.hashes(), half)
        chosen = anchors(hashes, size - half + 1) & words.complete(half)
        return words.text[chosen], hashes[chosen]

    return choose


def _extended_windows(half: int, size: int):
    def choose(block: TextBlock, seeds: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = block.words
        hashes = words.hashes()
        seeded = member(window_hashes(hashes, half), words.bounds, seeds)
        # Full windows that hold a repeated half-length one.
        back = size - half
        near = covered(np.flatnonzero(seeded), back + 1, len(words) + back)[back:] if len(words) else seeded
        chosen = near & words.complete(size)
        return words.text[chosen], window_hashes(hashes, size)[chosen]

    return choose


def member(hashes: np.ndarray, bounds: np.ndarray, known: pa.Array) -> np.ndarray:
    """Mark the hashes that are among the known ones of their own text."""
    out = np.zeros(len(hashes), dtype=bool)
    for i in np.flatnonzero(known.is_valid().to_numpy(zero_copy_only=False)):
        part = slice(bounds[i], bounds[i + 1])
        out[part] = np.isin(hashes[part], known[int(i)].values.to_numpy().view(np.uint64))
    return out


def _keep_words(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, known = batch.columns
            for block in blocks(texts):
                words, windows = block.words, known.slice(block.first, len(block))
                found = windows.null_count < len(windows)
                gone = np.zeros(len(words), dtype=bool)
                if found:
                    starts = member(window_hashes(words.hashes(), size), words.bounds, windows) & words.complete(size)
                    gone = covered(np.flatnonzero(starts), size, len(words))
                kept = []
                for i in range(len(block)):
                    own = block.data[block.bounds[i] : block.bounds[i + 1]].tobytes().split()
                    part = gone[words.bounds[i] : words.bounds[i + 1]]
                    kept.append(b" ".join(compress(own, ~part) if part.any() else own))
                before = np.concatenate([[0], np.cumsum(gone)])[words.bounds]
                yield pa.record_batch(
                    [ids.slice(block.first, len(block)), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(np.diff(words.bounds)), pa.array(np.diff(before))],
                    names=["id", "text", "n_words", "n_removed"],
                )

    return run
