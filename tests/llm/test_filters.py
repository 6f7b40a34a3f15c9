"""Rule statistics, the forest, toxicity and benchmark items."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from claimlens.llm import toxicity
from claimlens.llm.decontamination import find_items
from claimlens.llm.quality_forest import filter_by_statistics
from claimlens.llm.rule_statistics import rule_statistics
from claimlens.llm.toxicity import score_toxicity, train
from tests.llm.texts import DOCS, frame, prose


def counted(text):
    text = text or ""
    words, seen, repeated = re.findall(r"[^\x20\x09-\x0D]+", text), set(), 0
    for line in text.split("\n"):
        if line.strip(" \t\r\v\f"):
            repeated += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_statistics_match_brute_force(spark):
    rows = [*DOCS, (50, "a|b <c>\nx\n\nx\n x\nx"), (51, "été #1 " * 9)]
    got = rule_statistics(frame(spark, rows)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {i: counted(t) for i, t in rows}


def test_forest_drops_odd_documents_only(spark):
    good = [(i, prose(i, 60)) for i in range(200)]
    bad = [(i, " ".join(f"{w}$$$" for w in prose(i, 60).split())) for i in range(200, 220)]
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(0, 220, 2)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in filter_by_statistics(frame(spark, good + bad + [(900, None)]), labels).collect()}
    assert kept == {i: i < 200 for i in range(220)} | {900: False}
    unlabelled = filter_by_statistics(frame(spark, bad), labels.limit(0))
    assert all(r["kept"] for r in unlabelled.collect())


def test_each_statistic_can_make_a_document_odd(spark):
    rng = random.Random(6)

    def page(i):
        words = [w.capitalize() if rng.random() < 0.1 else w for w in prose(i, 200).split()]
        return "".join(w + ("\n" if rng.random() < 0.05 else " ") for w in words)

    good = [(i, page(i)) for i in range(400)]
    odd = [(1000, page(1000).upper()), (1001, re.sub(r"(\S+)\s(\S+)\s(\S+)\s(\S+)\s(\S+)", r"\1\2\3\4\5", page(1001))), (1002, "\n".join(page(1002).split()))]
    labels = spark.createDataFrame([(i, 1) for i in range(0, 400, 2)], "doc_id long, quality int")
    judged = {r["doc_id"]: r for r in filter_by_statistics(frame(spark, good + odd), labels).collect()}
    assert [judged[i]["base_failed"] or judged[i]["kept"] for i, _ in odd] == [False] * 3
    assert sum(judged[i]["kept"] for i, _ in good) >= 0.98 * len(good)


def test_a_combination_can_make_a_document_odd(spark):
    """Made-up pages either in capitals or with a line for each few words; none has both."""
    rng = random.Random(16)

    def page(i, capitals, lines):
        words = [w.upper() if rng.random() < (0.6 if capitals else 0.05) else w for w in prose(i, 200).split()]
        return "".join(w + ("\n" if rng.random() < (0.5 if lines else 0.04) else " ") for w in words)

    good = [(i, page(i, i % 2, not i % 2)) for i in range(600)]
    odd = [(1000 + i, page(1000 + i, True, True)) for i in range(10)]
    labels = spark.createDataFrame([(i, 1) for i in range(0, 600, 3)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in filter_by_statistics(frame(spark, good + odd), labels).collect()}
    assert sum(kept[i] for i, _ in odd) <= 2
    assert sum(kept[i] for i, _ in good) >= 0.98 * len(good)


def test_toxicity_learns_sentences_from_document_labels(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(600):  # made-up insults stand in for real ones
        sentences = [prose(1000 * i + k, 8) for k in range(6)]
        if i % 3 == 0:
            sentences[rng.randrange(6)] += rng.choice([" snorkface", " Gloopbrain"])
        rows.append((i, ". ".join(sentences)))
        labels.append((i, int(i % 3 == 0)))
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    docs = frame(spark, rows + [(900, None), (901, "...")])
    model = train(docs, known.where("doc_id % 5 <> 0"))
    scored = {r["doc_id"]: r for r in score_toxicity(docs, model).collect()}
    held_out = [i for i in range(0, 600, 5)]
    assert sum((scored[i]["score"] >= 0.5) == (i % 3 == 0) for i in held_out) >= 0.95 * len(held_out)
    assert scored[900]["score"] == scored[901]["score"] == 0
    worst = scored[0]["offending"][0]
    assert re.search("snorkface|Gloopbrain", rows[0][1].encode()[worst["start"] : worst["end"]].decode())


def test_items_are_found_with_edits(spark):
    rng = random.Random(8)
    items = [(i, prose(5000 + i, rng.randrange(12, 60))) for i in range(60)]
    rows, want = [], set()
    for i in range(300):
        item, text = items[i % 60]
        words = text.split()
        for _ in range(len(words) // 10 if i >= 60 else 0):  # the first 60 stay exact
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = [f"edit{i}"]
        rows.append((i, prose(9000 + i, rng.randrange(80)) + " " + ", ".join(words).upper() + "\n" + prose(7000 + i, 20)))
        want.add((i, item))
    clean = [(1000 + i, prose(20_000 + i, 200)) for i in range(50)]
    known = spark.createDataFrame([*items, (98, None), (99, "")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["edits"] for r in find_items(frame(spark, rows + clean + DOCS), known).collect()}
    assert set(got) <= want and len(got) >= 0.95 * len(want)
    assert all(got[i, i] == 0 for i in range(60))
    assert find_items(frame(spark), known.where(F.lit(False))).collect() == []


def test_items_of_any_length_are_found_at_the_most_edits(spark):
    rng = random.Random(9)
    items = [(i, prose(60_000 + i, (16, 32, 64)[i % 3])) for i in range(900)]
    rows = []
    for i, text in items:
        words = text.split()
        for at in sorted(rng.sample(range(len(words)), len(words) // 5), reverse=True):
            words[at : at + 1] = rng.choice([[], [f"edit{at}"], [words[at], f"edit{at}"]])  # dropped, replaced, added
        rows.append((i, " ".join([prose(70_000 + i, rng.randrange(20, 80)), *words, prose(80_000 + i, 20)])))
    known = spark.createDataFrame(items, "item_id long, text string")
    found = Counter(r["item_id"] % 3 for r in find_items(frame(spark, rows), known).collect() if r["item_id"] == r["doc_id"])
    assert min(found[k] for k in range(3)) >= 0.97 * 300


def test_training_sends_only_telling_words_to_the_driver(spark, monkeypatch):
    fit, sent = toxicity._fit, []
    monkeypatch.setattr(toxicity, "_fit", lambda table, *rest: sent.append(table) or fit(table, *rest))
    docs = frame(spark, [(i, prose(i, 50) + (" grumblefoo." if i % 10 == 0 else ".")) for i in range(400)])
    labels = spark.range(400).selectExpr("id as doc_id", "cast(id % 10 = 0 as int) as toxic")
    model = train(docs, labels)
    assert (model.weights > 0).any()
    assert sent[0].nbytes < 400 * 50
