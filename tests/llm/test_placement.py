"""Mixing, sharding, archives, surrogates and the whole pipeline."""

from __future__ import annotations

import gzip
import os
import re
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimlens.llm.mixing import mix_sources, source_targets, with_copies
from claimlens.llm.sharding import ShardTree, number_in_shards, shard_of
from claimlens.llm.surrogates import replace_personal_data, replacements
from claimlens.llm.web_archive import read_archive, write_archive
from tests.llm.texts import DOCS, frame


def test_targets_share_what_capped_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000), ("c", 0)], "source string, size long")
    got = {r["source"]: r["target"] for r in source_targets(sizes).collect()}
    # Weights 3, 1, 2 and 3 again for the NULL source; a is capped at 20, NULL at 2000.
    assert got["a"] == 20 and got["c"] == 0 and got[None] == pytest.approx(2000) and got["b"] == pytest.approx(995)


def test_mix_comes_near_its_targets(spark):
    rows = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("s"), (F.col("id") % 7).cast("string"))).alias("source"),
        (F.xxhash64("id") % 50 + 51).alias("size"),
    )
    mix = with_copies(rows, F.col("size")).groupBy("document.source").agg(
        F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")
    )
    for r in mix.collect():
        assert abs(r["taken"] - r["target"]) <= 60 and r["most"] <= 2
    first, again = (sorted(r["doc_id"] for r in mix_sources(rows, F.col("size")).collect()) for _ in range(2))
    assert first == again
    assert mix_sources(rows.limit(0), F.col("size")).collect() == []


def test_preferred_documents_come_again_more_often(spark):
    rows = spark.range(8000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.when(F.col("id") % 2 == 0, 20).otherwise(2000).alias("size"))

    def again(**options):
        mix = with_copies(rows, F.col("size"), **options).groupBy("size").agg(F.avg(F.col("copies") - 1).alias("share"))
        return {r["size"]: r["share"] for r in mix.collect()}

    by_length = again()
    assert by_length[2000] > 0.45 and by_length[20] < 0.35  # odds differ by the fourth root of 95, about 3.1
    even = again(preference=F.lit(1.0))
    assert abs(even[2000] - even[20]) < 0.05
    short_first = again(preference=F.when(F.col("size") == 20, 50.0).otherwise(None))
    assert short_first[20] > 0.99


def test_a_new_shard_only_takes(spark):
    tree = ShardTree.even(16)
    placed = spark.range(20_000).select("id", shard_of(F.col("id"), tree).alias("shard"), shard_of(F.col("id"), tree.grown("new", 16)).alias("grown"))
    assert placed.where("shard <> grown and grown <> 16").isEmpty()
    assert 900 < placed.where("grown = 16").count() < 1500
    numbered = number_in_shards(placed, ["id"]).groupBy("shard").agg(F.count("*").alias("n"), F.min("slot").alias("low"), F.max("slot").alias("high"), F.countDistinct("slot").alias("slots"))
    assert all((r["low"], r["high"], r["slots"]) == (0, r["n"] - 1, r["n"]) for r in numbered.collect())


def test_a_changed_weight_moves_only_its_subtree(spark):
    before = {"east": {"r1": {0: 1.0, 1: 1.0}, "r2": {2: 1.0}}, "west": {"r1": {3: 1.0, 4: 1.0}}}
    after = {"east": {"r1": {0: 1.0, 1: 3.0}, "r2": {2: 1.0}}, "west": {"r1": {3: 1.0, 4: 1.0}}}
    moved = spark.range(5000).select(shard_of(F.col("id"), ShardTree(before)).alias("a"), shard_of(F.col("id"), ShardTree(after)).alias("b")).where("a <> b")
    assert moved.where("b in (3, 4)").isEmpty() and not moved.isEmpty()


def test_archive_round_trip(spark, work_dir):
    rows = [(1, "http://a", "<p>é</p>"), (2, None, None), (3, "x y", "<p>é</p>"), (4, "b", "\r\n\r\nWARC/1.1 " * 9000), (5, "c", ""), (6, "d", "0\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = os.path.join(work_dir, f"archive-{uuid.uuid4().hex[:8]}")
    write_archive(pages.repartition(3), path, segment_bytes=1000)
    got = {r["page_id"]: r for r in read_archive(spark, path).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    assert {i: r["refers_to"] for i, r in got.items() if r["record_type"] == "revisit"} == {1: 3, 2: 5}
    for page, _, html in rows:
        payload = (html or "").encode()
        assert got[page]["payload_bytes"] == len(payload)
        assert got[page]["payload"] is None if page in (1, 2) else bytes(got[page]["payload"]) == payload


def test_archive_keeps_repeated_and_nameless_pages(spark, work_dir):
    long, other = "long page " * 500, "other page " * 500  # both need several segments
    rows = [(1, "a", long), (1, "a", long), (1, "a", other), (1, "b", other), (None, "c", long), (None, "c", long), (None, "d", other), (2, "e", other)]
    path = os.path.join(work_dir, f"archive-{uuid.uuid4().hex[:8]}")
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), path, segment_bytes=1000)
    got = Counter((r["page_id"], r["url"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in read_archive(spark, path).collect())
    revisits = {(1, "a", other), (1, "b", other)}
    assert got == Counter((*row[:2], len(row[2]), *(("revisit", 2) if row in revisits else ("response", None))) for row in rows)


def test_archives_of_other_programs(spark, work_dir):
    """Made-up records in the forms that crawlers write: a gzip member for each record, other versions and types."""

    def record(kind, number, block, version="1.0", **headers):
        lines = {"WARC-Type": kind, "warc-record-id": f"<urn:uuid:{number}>", "WARC-Target-URI": f"http://x/{number}", **headers, "Content-Length": len(block)}
        text = f"WARC/{version}\r\n" + "".join(f"{k.replace('_', '-')}:{v}\r\n" for k, v in lines.items())
        return text.encode() + b"\r\n" + block + b"\r\n\r\n"

    page = b"HTTP/1.0 200 OK\r\ncontent-type:text/html\r\n\r\nhello"
    records = [
        record("warcinfo", 0, b"software: made up"), record("request", 1, b"GET / HTTP/1.0\r\n\r\n"), record("response", 2, page),
        record("response", 3, page, "1.1", WARC_Payload_Digest="md5:abc"), record("resource", 4, b"\x00plain", Content_Type="text/plain"),
        record("response", 5, page[:20], WARC_Segment_Number=1), record("metadata", 6, b""),
        record("continuation", 7, page[20:], WARC_Target_URI="http://x/5", WARC_Segment_Number=2, WARC_Segment_Origin_ID="<urn:uuid:5>", WARC_Segment_Total_Length=len(page)),
    ]
    records[-1] = records[-1].replace(b"WARC-Target-URI:http://x/7\r\n", b"")
    folder = os.path.join(work_dir, f"archive-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    with open(f"{folder}/members.warc.gz", "wb") as f:
        f.write(b"".join(map(gzip.compress, records)))
    with open(f"{folder}/plain.warc", "wb") as f:
        f.write(records[2])
    got = sorted((r["url"], bytes(r["payload"])) for r in read_archive(spark, folder).collect())
    assert got == [("http://x/2", b"hello"), ("http://x/2", b"hello"), ("http://x/3", b"hello"), ("http://x/4", b"\x00plain"), ("http://x/5", b"hello")]


def test_replacements_never_run_out(spark):
    """Made-up mail addresses so short that only 256 others have their form."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    mails = [f"{a}@{b}.com" for a in letters for b in letters]
    got = replacements(spark.createDataFrame([(m,) for m in mails], "original string"), "secret").collect()
    assert sorted(r["original"] for r in got) == mails
    assert len({r["replacement"] for r in got} | set(mails)) == 2 * len(mails)
    assert all(re.fullmatch(r"[a-z]+@[a-z]\.com", r["replacement"]) for r in got)


def test_surrogates_keep_people_apart_and_together(spark):
    # Made-up people and numbers.
    rows = [
        (1, "Anna Schmidt, +1 (663) 555-6869, anna@mail2.example.com. Frau Schmidt logs in from 10.1.2.3."),
        (2, "Anna Schmidt and Maria Schmidt; 4316522678525456###; Иван Петров"),
        (3, None), (4, ""), (None, "anna@mail2.example.com"), (5, "nothing here"),
    ]
    got = {r["doc_id"]: r["text"] for r in replace_personal_data(frame(spark, rows), "secret").collect()}
    assert got[3] is None and got[4] == "" and got[5] == "nothing here"
    everything = " ".join(t or "" for t in got.values())
    for original in ("Schmidt", "555-6869", "anna@", "10.1.2.3", "4316522678525456", "Петров"):
        assert original not in everything
    surname = got[1].split()[1].strip(",")
    assert f"Frau {surname}" in got[1] and got[2].count(surname) == 2
    first, second = got[2].split()[0], got[2].split()[3]
    assert first == got[1].split()[0] and first != second
    assert got[None] in got[1]


def test_surrogates_cover_whole_names_and_short_mentions(spark):
    rows = [  # made-up people and numbers
        (1, "Alice Smith called. Smith was late, said Alice. Smith's car, the Smith-Report, Smithson and Aliceville stay."),
        (2, "Mary McDonald, Anna Smith-Jones and Mary O'Brien met; O'Brien and McDonald left before Smith-Jones."),
        (3, "Call 555-123-4567, 555.123.4568 or 1-555-123-4569, not 12-555-123-45678."),
        (4, "Smith and Alice are no full mention."),
    ]
    got = {r["doc_id"]: r for r in replace_personal_data(frame(spark, rows), "secret").collect()}
    assert not re.search(r"\b(Smith|Alice)\b", got[1]["text"]) and got[1]["text"].endswith("-Report, Smithson and Aliceville stay.")
    given, surname = got[1]["text"].split()[:2]
    assert got[1]["text"].startswith(f"{given} {surname} called. {surname} was late, said {given}. {surname}'s car") and got[1]["n_replaced"] == 6
    assert not re.search("Mary|Anna|Donald|Mc|Smith|Jones|Brien|O'", got[2]["text"]) and got[2]["n_replaced"] == 9
    assert not re.search("123.456[789],? ", got[3]["text"]) and got[3]["text"].endswith(", not 12-555-123-45678.") and got[3]["n_replaced"] == 3
    assert got[4]["text"] == rows[3][1]


def test_pipeline_stages_keep_columns_and_clean_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = corpus_pipeline.written(stage(spark, docs, f"{data_dir}/sf0.001"), name.replace(" ", "-"))
        assert kept.columns == docs.columns and 0.8 * docs.count() < kept.count() <= docs.count()
        docs = kept
    assert "shard" in corpus_pipeline.shard(spark, frame(spark, DOCS), "").columns
