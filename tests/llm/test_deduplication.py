"""Passages, byte strings and similar sets against brute-force versions."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.llm import similar_texts, suffix_merge
from claimlens.llm.components import connected_components
from claimlens.llm.passages import remove_repeated_passages
from claimlens.llm.similar_texts import _common_shingles, link_similar
from claimlens.llm.suffix_merge import _by_document, _common_seeds, _reach_of_few, _reach_of_many, merged, remove_repeated_bytes
from tests.llm.texts import DOCS, PASSAGE, frame, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def without_repeats(rows, cut, size):
    """Keep the units of each document that no window of an earlier document covers."""
    units = {i: cut(t or "") for i, t in rows}
    first = {}
    for i in sorted(units):
        for at in range(len(units[i]) - size + 1):
            first.setdefault(tuple(units[i][at : at + size]), i)
    out = {}
    for i, own in units.items():
        gone = [False] * len(own)
        for at in range(len(own) - size + 1):
            if first[tuple(own[at : at + size])] < i:
                gone[at : at + size] = [True] * size
        out[i] = [u for u, g in zip(own, gone, strict=True) if not g], gone
    return out


def test_passages_match_brute_force(spark):
    for size in (50, 7):
        want = {i: (" ".join(kept), len(gone), sum(gone)) for i, (kept, gone) in without_repeats(DOCS, WORD.findall, size).items()}
        got = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in remove_repeated_passages(frame(spark), size).collect()}
        assert got == want


def test_byte_strings_match_brute_force(spark):
    want = {}
    for i, (kept, gone) in without_repeats(DOCS, lambda t: list(t.encode()), 50).items():
        want[i] = bytes(kept), len(gone), sum(gone), len(re.findall("1+", "".join("01"[g] for g in gone)))
    rows = remove_repeated_bytes(frame(spark).repartition(5)).collect()
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in rows} == want


def test_byte_strings_survive_another_row_order_on_each_read(spark):
    """Made-up documents whose order changes whenever they are read, as after a shuffle or a lost task."""
    rows = [(i, prose(60_000 + i // 2, 30)) for i in range(200)]
    texts = frame(spark, rows).cache()
    texts.count()
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "9")
    try:
        unsteady = texts.repartition(4).sortWithinPartitions(F.rand())
        removed = {r["doc_id"]: r["n_removed"] for r in remove_repeated_bytes(unsteady).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert removed == {i: len(text) if i % 2 else 0 for i, text in rows}


def test_finds_of_all_buckets_make_one_row_for_each_document(spark):
    buckets = spark.range(40).select(F.col("id").cast("int").alias("bucket"))
    work = lambda rows: (np.arange(-5, 5), np.full(10, rows[0]["bucket"], np.uint32))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")  # several tasks then find something for the same document
    try:
        found = [(r["id"], sorted(np.frombuffer(r["found"], np.uint32))) for r in _by_document(buckets, work, 3).collect()]
    finally:
        spark.conf.unset(merging)
    assert sorted(found) == [(i, list(range(40))) for i in range(-5, 5)]


def test_many_suffixes_are_judged_like_few():
    rng = random.Random(6)
    for _ in range(200):
        entries = []
        for i in range(rng.randrange(2, 12)):
            right, left = rng.randrange(32, 51), rng.randrange(0, 35)
            raw = b"s" * 16 + bytes(rng.choices(b"ab", [9, 1], k=right - 16)) + b"\xff" * (50 - right)
            raw += bytes(rng.choices(b"ab", [9, 1], k=left)) + b"\xff" * (34 - left)
            entries.append((rng.randrange(4), int.from_bytes(raw), right, left))
        assert _reach_of_few(entries, 50, 34) == _reach_of_many(entries, 50, 34)


@pytest.mark.parametrize("marks", [_common_seeds, _common_shingles])
def test_common_text_is_told_alike_at_every_size(spark, marks, monkeypatch):
    """Made-up texts, a tenth of them with one notice: more of them mark no larger share."""
    for module in (similar_texts, suffix_merge):
        monkeypatch.setattr(module, "COMMON_SAMPLE", 200)
    shares = []
    for n in (400, 4000):
        rows = [(i, prose(70_000 + i, 12) + (" " + PASSAGE if i % 10 == 0 else "")) for i in range(n)]
        shares.append(marks(frame(spark, rows, "id").select("id", "text").repartition(4)).sum())
    assert 40 < shares[0] < 1000 and 40 < shares[1] < 1.3 * shares[0]


def test_rows_without_id_are_left_alone(spark):
    text = DOCS[0][1]
    docs = frame(spark, [(None, text), (1, text), (None, text), (2, text), (2, text)])
    passages = sorted((r["doc_id"] or 0, r["n_removed"]) for r in remove_repeated_passages(docs).collect())
    assert passages == [(0, 0), (0, 0), (1, 0), (2, 120), (2, 120)]
    strings = sorted((r["doc_id"] or 0, r["n_removed"] > 0) for r in remove_repeated_bytes(docs).collect())
    assert strings == [(0, False), (0, False), (1, False), (2, True), (2, True)]


def test_empty_tables(spark):
    docs = frame(spark, []).limit(0)
    for operator in (remove_repeated_passages, remove_repeated_bytes, link_similar):
        assert operator(docs).collect() == []


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def linked(rows):
    sets = {i: shingles(t) for i, t in rows}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    return {i: (len(sets[i]), component[i]) for i in sets}


def test_similar_sets_match_brute_force(spark):
    rng = random.Random(4)
    chain, rows = DOCS[0][1].split(), list(DOCS)
    for i in range(100, 130):  # each a few words from the one before; far ones are linked through others
        chain[rng.randrange(len(chain))] = f"new{i}"
        rows.append((i, " ".join(chain)))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_similar(frame(spark, rows)).collect()}
    assert got == linked(rows)


def test_longer_copies_link(spark):
    rows = []
    for i in range(200):  # 20 shingles, and the same with 5 more
        text = prose(30_000 + i, 24)
        rows += [(2 * i, text), (2 * i + 1, text + " " + prose(40_000 + i, 5))]
    got = {r["doc_id"]: r["component_id"] for r in link_similar(frame(spark, rows)).collect()}
    assert got == {i: i - i % 2 for i in range(400)}


def test_a_longer_copy_of_a_common_text_links(spark):
    text = prose(50_000, 104)
    rows = [(i, text) for i in range(500)] + [(500, text + " " + prose(50_001, 20))]
    assert {r["component_id"] for r in link_similar(frame(spark, rows)).collect()} == {0}


def test_edited_copies_that_just_miss_their_group_match_brute_force(spark):
    """Made-up copies of one text with one to five changed words: some link with the group, some only with each other."""
    rng, rows = random.Random(8), []
    for i in range(60):
        words = prose(80_000, 104).split()
        for at in rng.sample(range(4, 100), 1 + i % 5):
            words[at] = f"new{rng.randrange(3)}"
        rows.append((i, " ".join(words)))
    want = linked(rows)
    assert 1 < len({component for _, component in want.values()}) < 60
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_similar(frame(spark, rows)).collect()}
    assert got == want


def test_copies_with_many_words_of_their_own_are_not_compared(spark, monkeypatch):
    """Made-up copies of one text, each with new words at every twentieth place: all share much, none enough."""
    compared, overlaps = [], similar_texts._overlaps

    def counted(pairs, full):
        compared.append(pairs.count())
        return overlaps(pairs, full)

    monkeypatch.setattr(similar_texts, "_overlaps", counted)
    words = prose(90_000, 204).split()
    rows = [(i, " ".join(f"own{i}x{at}" if at % 20 == 10 else word for at, word in enumerate(words))) for i in range(40)]
    rows += [(100 + i, rows[0][1] + f" tail{i}") for i in range(2)]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_similar(frame(spark, rows)).collect()}
    assert got == linked(rows)
    assert sum(compared) <= 4


def test_an_id_with_two_texts_keeps_its_links(spark):
    """Rows that share an id are counted together, which must not hide that one of them is like another document."""
    text = prose(91_000, 104)
    rows = [(1, text + " tail"), (2, text), (2, prose(91_001, 300))]
    assert {r["component_id"] for r in link_similar(frame(spark, rows)).collect()} == {1}


def test_components_of_a_long_chain(spark):
    pairs = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r["id"]: r["component"] for r in connected_components(pairs).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_loser_tree_merges_and_counts_shared_bytes():
    rng, width = random.Random(5), 6
    shared = lambda a, b: next((i for i in range(width) if a[i] != b[i]), width)
    for _ in range(300):
        runs = [sorted({bytes(rng.choices(b"ab", k=width)) for _ in range(rng.randrange(9))}) for _ in range(rng.randrange(1, 7))]
        coded = [iter([(int.from_bytes(k), shared(run[i - 1], k) if i else 0) for i, k in enumerate(run)]) for run in runs]
        out = [(entry[0].to_bytes(width), n) for _, n, entry in merged(coded, width)]
        keys = sorted(k for run in runs for k in run)
        assert out == [(k, shared(keys[i - 1], k) if i else 0) for i, k in enumerate(keys)]


def test_hot_groups_keep_every_member(spark):
    groups = defaultdict(int)
    for r in link_similar(frame(spark, [(i, DOCS[0][1] + f" tail{i % 3}") for i in range(400)])).collect():
        groups[r["component_id"]] += 1
    assert groups == {0: 400}
