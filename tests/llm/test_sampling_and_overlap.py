"""Importance resampling, fill-in-the-middle texts and n-gram overlap groups, beyond what the queries use."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import infilling, overlap, resampling
from tests.llm import brute
from tests.llm.test_operators import DOCS, WORDS


def test_crcs_of_spans_of_any_length():
    data = np.frombuffer(random.Random(5).randbytes(3000), dtype=np.uint8)
    spans = [(0, 1), (1, 2), (7, 135), (7, 136), (0, 256), (3, 260), (0, 3000), (2999, 3000)]
    starts, ends = np.array(spans).T
    assert resampling.span_crcs(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in spans]


def test_features_do_not_depend_on_blocks(monkeypatch):
    texts = [(text or "").encode() for _, text in DOCS]

    def found():
        return sorted((r, n, c) for part in resampling.text_features(texts) for r, n, c in zip(*map(np.ndarray.tolist, part)))

    whole = found()
    monkeypatch.setattr(resampling, "_BLOCK_BYTES", 50)
    monkeypatch.setattr(resampling, "_BLOCK_WORDS", 7)
    assert found() == whole and whole


def test_resample_keeps_rows_whole(spark):
    rows = [(i, " ".join(random.Random(i).choices(WORDS, k=25)), i) for i in range(60)] + [(None, "a b", 1), (3, None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank int").withColumn("weight", F.lit("w"))
    target = spark.createDataFrame([("old stones under bright water",)], "text string")
    drawn = resampling.resample(docs, target, percent=50)
    assert drawn.columns == docs.columns
    want = brute.importance([r[:2] for r in rows if r[1] and r[0] is not None], ["old stones under bright water"], percent=50)
    assert resampling.resample(docs, target, percent=100).count() == 60
    assert drawn.count() == 30 and len(want) == 60


@pytest.mark.parametrize("unit,pattern", [("line", r"[^\n]*\n|[^\n]+"), ("word", r"[^\n ]*[\n ]|[^\n ]+")])
def test_cuts_at_lines_and_words(spark, unit, pattern):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    found = infilling.fill_in_middle(docs, unit=unit, rate=60, suffix_first=30, seed=11)
    got = {r[0]: tuple(r[1:]) for r in found.collect()}
    assert got == brute.infilling(DOCS, pattern, 60, 30, 11)
    assert {form for _, form, *_ in got.values()} == {"plain", "psm", "spm"}
    originals = {r["doc_id"]: r["original"] for r in infilling.with_originals(found).collect()}
    assert originals == {k: text or "" for k, text in DOCS}


def test_texts_with_markers_and_ids_that_are_missing_or_repeated(spark):
    rows = [(1, "a\n<S>\nb"), (None, "a\nb\nc"), (2, "x\ny"), (2, "x\ny"), (3, "a<\nS>b\n<")]
    found = infilling.with_originals(infilling.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string")))
    assert sorted((r["doc_id"] or 0, r["original"]) for r in found.collect()) == sorted((i or 0, t) for i, t in rows)
    assert found.where("form = 'plain'").count() == 1


@pytest.mark.parametrize("markers", [("<P>", "<P>", "<M>"), ("<P>", "<P>x", "<M>"), ("aba", "S", "M"), ("", "S", "M")])
def test_ambiguous_markers_are_refused(spark, markers):
    with pytest.raises(ValueError, match="marker"):
        infilling.fill_in_middle(spark.createDataFrame(DOCS, "doc_id long, text string"), markers=markers)


def edited_copies():
    """Made-up copies of one text with up to five changed words, cut ones, and short texts of three words."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = draw.choices(words, k=150)
    rows = []
    for i in range(150):
        text = list(base)
        for _ in range(draw.choice([0, 1, 1, 2, 2, 3, 4, 5])):
            text[draw.randrange(150)] = draw.choice(words)
        rows.append((i, " ".join(text)[:draw.choice([10**6, 10**6, 500])]))
    return rows + [(1000 + i, " ".join(draw.choices(words[:3], k=draw.randrange(30)))) for i in range(80)]


@pytest.mark.parametrize("percent,key_cost", [(90, 60), (90, 0), (80, 0)])
def test_every_link_counts_whichever_keys_are_used(spark, monkeypatch, percent, key_cost):
    monkeypatch.setattr(overlap, "KEY_COST", key_cost)
    monkeypatch.setattr(overlap, "REST_ROWS", 5)
    rows = edited_copies()
    found = overlap.overlap_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent=percent)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == brute.overlaps(rows, percent)


def test_groups_with_missing_and_repeated_ids(spark):
    text = " ".join(WORDS)
    rows = [(None, text), (5, text), (4, text + "."), (4, text + "."), (None, None), (6, ""), (7, None)]
    found = overlap.overlap_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent=80)
    got = sorted(((r[0] or 0, r[2] or 0) for r in found.collect()))
    assert got == [(0, 0), (0, 4), (4, 4), (4, 4), (5, 4), (6, 6), (7, 7)]
