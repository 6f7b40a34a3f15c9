"""Near words and their groups against a comparison of all pairs; all words are made up."""

from __future__ import annotations

import random

import pytest

from claimlens.llm.spelling import count_words, group_variants, near_words
from tests.llm.texts import frame


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def made_up_counts() -> dict[str, int]:
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.choice([3, 4, 5, 7, 8, 9, 10, 13]))) for _ in range(900)}
    words |= {"z" * 3000, "z" * 3001, "abcdefghijk", "abcdefghij", "bcdefghijk", "standingalone"}
    return {w: rng.choice([1, 2, 30, 50, 700, 9000]) for w in sorted(words)}


def test_near_words_and_forms_equal_brute_force(spark):
    counts = made_up_counts()
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert sorted(map(tuple, near_words(table).collect())) == sorted((w, v, counts[v]) for w in near for v in near[w])

    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 10 * counts[w] else None for w, v in form.items()}
    want = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        want.append((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    assert sorted(map(tuple, group_variants(table).collect()), key=repr) == sorted(want, key=repr)


def test_lists_cut_by_batches_lose_nothing(spark):
    counts = made_up_counts()
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    whole = sorted(map(tuple, near_words(table).collect()))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert sorted(map(tuple, near_words(table).collect())) == whole
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_words_are_counted_over_whole_texts(spark):
    rows = [
        (1, "Straßenbahn, STRASSENBAHN; straßenbahn"), (2, "ÉCOLIERS écoliers"), (3, None), (4, ""), (5, "short words"),
        (6, "漢字characters漢字 " * 5000), (1, "Straßenbahn\n"),
    ]
    got = {r["word"]: r["n"] for r in count_words(frame(spark, rows)).collect()}
    assert got == {"straßenbahn": 3, "strassenbahn": 1, "Écoliers": 1, "écoliers": 1, "characters": 5000}


@pytest.mark.parametrize("rows", [[], [("singleword", 5)]])
def test_few_words(spark, rows):
    got = group_variants(spark.createDataFrame(rows, "word string, n long")).collect()
    assert [tuple(r) for r in got] == [(w, None, w, n, 0, None) for w, n in rows]
