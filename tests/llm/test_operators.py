"""The corpus operators against plain restatements, on small made-up rows that include odd ones."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import (decontaminate, language, lines, packing, rules, simhash, suffixes, tokens, toolcalls,
                         trees, wavelet)
from marquee.llm.statistics import text_counts, text_statistics
from tests.llm import brute

WORDS = "the river keeps old stones under bright water while small birds watch from tall élan trees ñu 42".split()


def made_up_documents():
    """Prose from a fixed seed, with copies, near copies, shared passages and odd texts."""
    draw = random.Random(7)

    def prose(n):
        return " ".join(draw.choice(WORDS) + draw.choice(["", "", "", ",", ".", ".\n"]) for _ in range(n))

    passage, long = prose(60), prose(3000)
    texts = [prose(draw.randrange(1, 200)) for _ in range(25)]
    texts += [texts[3], texts[3], texts[4] + " end", f"{prose(30)} {passage} {prose(9)}", passage, long,
              long[:5000] + "x" + long[5000:], None, None, "", " ", "\n\n", "a", "Ünï", "#$% &", "  two  spaces \n",
              "ab" * 400, "z" * 700, "Shared Line\nown", "x<|endoftext|>y", "日本語のテキスト"]
    texts += [f"  shared LINE \t\n{prose(5)}" for _ in range(10)]
    return list(enumerate(texts, 1))


DOCS = made_up_documents()
ITEMS = [(1, DOCS[5][1]), (2, DOCS[28][1]), (10, "old stones"), (3, "watch"), (4, None), (5, ""), (1, DOCS[5][1])]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """The documents with extra columns whose names the operators use themselves."""
    path = str(tmp_path_factory.mktemp("docs") / "t")
    (spark.createDataFrame(DOCS, "doc_id long, text string")
     .withColumns({"line": F.lit(1), "doc": F.lit("d"), "n": F.lit(None).cast("int"), "part": F.lit(2)})
     .repartition(3).write.parquet(path))
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_common_lines(spark, docs, empty):
    want = brute.common_lines(DOCS)
    runs = lines.LineRuns(spark, fanout=2)
    for batch in docs.randomSplit([1.0] * 5, 1):
        runs.add(batch)
    got = {r["doc"]["doc_id"]: (r["n_lines"], r["n_dropped"], r["doc"]["text"] or "") for r in runs.clean(docs).collect()}
    assert got == want and sum(w[1] for w in want.values()) >= 11
    assert {r["doc_id"]: r["text"] or "" for r in lines.drop_common_lines(docs).collect()} == {
        k: v[2] for k, v in want.items()}
    assert lines.drop_common_lines(docs).columns == docs.columns
    assert lines.drop_common_lines(empty).count() == 0


def test_contamination(spark, docs, empty):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = decontaminate.contamination(docs, items).collect()
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"], r["contaminated"]) for r in found}
    assert got == brute.contamination(DOCS, ITEMS)
    kept = {r["doc_id"] for r in decontaminate.drop_contaminated(docs, items).collect()}
    assert kept == {k for k, v in got.items() if not v[3]}
    assert decontaminate.contamination(empty, items).count() == 0
    assert decontaminate.contamination(docs, items.where("false")).where("contaminated").isEmpty()


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "a b c d x e f g h"), (2, "h g f e d c b a")], "doc_id long, text string")
    passages = decontaminate.Passages(spark.createDataFrame([(7, "a b c d e f g h")], "item_id long, text string"), 4)
    found = decontaminate.proximity_matches(decontaminate.index(docs, passages), passages, slack=1)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, "7")}


def test_proximity_finds_an_edit_in_the_middle(spark):
    passage = [f"w{i}" for i in range(20)]
    edited = " ".join([*passage[:10], "changed", *passage[11:]])
    docs = spark.createDataFrame([(1, f"before it {edited} after"), (2, " ".join(passage[:8]))], "doc_id long, text string")
    passages = decontaminate.Passages(spark.createDataFrame([(7, " ".join(passage))], "item_id long, text string"))
    found = decontaminate.proximity_matches(decontaminate.index(docs, passages), passages).collect()
    assert [(r["doc_id"], r["item_id"], r["start"], r["share"]) for r in found] == [(1, "7", 2, 17 / 19)]


def test_near_duplicates(docs, empty):
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"])
           for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == brute.near_duplicates(DOCS)
    assert {r["doc_id"] for r in simhash.drop_near_duplicates(docs).collect()} == {c for _, c in got.values()}
    assert simhash.near_duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_find_every_close_pair(spark, distance):
    draw = random.Random(distance)
    base = draw.getrandbits(64)
    values = {base ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(5))) for _ in range(60)}
    values = sorted(v - 2**64 if v >= 2**63 else v for v in values)
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    want = {(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= distance}
    assert {tuple(r) for r in simhash.links(prints, distance).collect()} == want


def test_keys_of_fingerprints_are_not_broadcast(spark):
    prints = spark.range(100).select(F.xxhash64("id").alias("fingerprint"))
    assert "Broadcast" not in simhash.links(prints)._jdf.queryExecution().executedPlan().toString()


def test_rows_of_documents_are_not_broadcast(spark):
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.concat(F.lit("text number "), "id").alias("text"))
    for found in (simhash.near_duplicate_groups(docs), simhash.drop_near_duplicates(docs)):
        assert found.count() == 100
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_chains_keep_to_their_budgets(spark):
    # Differing bits in the ring's fifth, first and eighth segment of eight.
    bits = [(1 << 32, True), (3 << 32, False), (1, False), (3 << 56, True)]
    got = spark.range(1).select(*[simhash._within_budgets(F.lit(b), F.lit(0), 2).alias(str(b)) for b, _ in bits]).first()
    assert list(got) == [within for _, within in bits]


def test_repeated_passages(docs, empty):
    got = {r["doc_id"]: (r["n_bytes"], r["n_bytes"] - len(r["kept"]), len(r["removed"]), bytes(r["kept"]))
           for r in suffixes.without_repeats(docs).collect()}
    assert got == brute.repeated_bytes(DOCS)
    assert suffixes.without_repeats(empty).count() == 0


def test_passage_quoted_by_most_documents_fills_no_bucket(spark, monkeypatch):
    draw, sizes, merged = random.Random(11), [], suffixes._merged
    passage = " ".join(draw.choices(WORDS, k=60))
    # Made-up texts around one passage; a few also share the words next to it.
    rows = [(i, f"{draw.getrandbits(400):x} {passage[:280]}{'same end' if i % 9 == 0 else ''} {draw.getrandbits(400):x}")
            for i in range(300)]

    def measured(runs, length):
        sizes.extend(r["n"] for r in runs.groupBy("bucket").agg(F.sum(F.size("blocks")).alias("n")).collect())
        return merged(runs, length)

    monkeypatch.setattr(suffixes, "BUCKET_BLOCKS", 64)
    monkeypatch.setattr(suffixes, "_merged", measured)
    found = suffixes.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {r["doc_id"]: (r["n_bytes"], r["n_bytes"] - len(r["kept"]), len(r["removed"]), bytes(r["kept"])) for r in found}
    assert got == brute.repeated_bytes(rows)
    assert max(sizes, default=0) <= 2 * 64


def test_merge_orders_suffixes():
    texts = [b"banana bandana", b"bandana banana", b"an an an an an"]
    runs = [suffixes.Run.of([t], 6) for t in texts]
    order = sorted(t[i:i + 6] for t in texts for i in range(len(t) - 5))
    shared = [0, *(len(os.path.commonprefix([a, b])) for a, b in zip(order, order[1:]))]
    assert [s for s, _ in suffixes.merge(runs)] == shared


def test_token_ids_equal_the_librarys(tokenizer):
    for name in (tokenizer, tokenizer.replace("byte_bpe_50k", "word_bpe_49k")):
        own = tokens.WordEncoder(open(name).read())
        odd = ["It's  we'll x", " a\n\n b", "tab\tx ", " wide", "ǅ İ ΣΑΣ", "é é", "a_b c1,2 'tis", "x \x1c y"]
        for text in [t for _, t in DOCS if t] + odd:
            assert own.encode(text).tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_shards(spark, docs, tokenizer, tmp_path):
    wavelet.write_shards(docs, tokenizer, str(tmp_path / "s"), shard_tokens=500)
    shards = wavelet.read_shards(spark, str(tmp_path / "s"))
    assert shards.count() > 3
    own, start = tokens.WordEncoder(open(tokenizer).read()), 0
    for row in wavelet.read_tokens(shards).orderBy("doc_id").collect():
        want = own.encode(DOCS[row["doc_id"] - 1][1], 0)
        assert (row["start"], row["n_tokens"], bytes(row["ids"])) == (start, len(want), want.tobytes())
        start += len(want)
    token = int(own.encode(" river")[0])
    want = {(i, p) for i, t in DOCS for p in np.flatnonzero(own.encode(t) == token).tolist()}
    assert {tuple(r) for r in wavelet.find_token(shards, token).collect()} == want


@pytest.mark.parametrize("size", [0, 1, 64, 1000])
def test_wavelet_matrix(size):
    ids = np.random.default_rng(size).integers(0, 300, size).astype("<u4")
    matrix = wavelet.WaveletMatrix.from_bytes(wavelet.WaveletMatrix.of(ids).to_bytes())
    assert (matrix.decode() == ids).all() and (size == 0 or (matrix.access(np.arange(size)) == ids).all())
    for token in (0, 7, 299, 100_000):
        assert matrix.find(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token, size // 3, size // 2) == (ids[size // 3:size // 2] == token).sum()


def test_packing(docs, empty, tokenizer):
    rows = packing.pack_documents(docs, tokenizer, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    own = tokens.WordEncoder(open(tokenizer).read())
    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        assert b"".join(pieces["ids"]) == own.encode(DOCS[doc_id - 1][1], 0).tobytes()
        assert (pieces["length"].iloc[:-1] == 64).all()
    ends = rows["offset"] + rows["length"]
    assert (ends.groupby(rows["sequence_id"]).shift(fill_value=0) == rows["offset"]).all() and ends.max() <= 64
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 64) + 1
    assert packing.pack_documents(empty, tokenizer).count() == 0


def test_base_statistics(docs):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in text_statistics(docs).collect():
        assert tuple(row[c] for c in columns) == brute.base_statistics(DOCS[row["doc_id"] - 1][1])
    assert len(text_counts(b"")) == 12


@pytest.fixture(scope="module")
def marked(spark):
    """Made-up good prose and shouted junk, with labels for it."""
    draw = random.Random(3)
    texts = [(i, " ".join(draw.choice(WORDS) for _ in range(40)) if i % 3 else "BUY!!! NOW### " * draw.randrange(9, 20))
             for i in range(300)]
    labels = [(i, int(i % 3 > 0)) for i in range(0, 300, 2)] + [(0, 0), (None, 1), (999, 0), (1, None)]
    return (spark.createDataFrame(texts + [(300, None), (301, "")], "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, quality int"))


def test_quality_trees_and_rules(marked):
    docs, labels = marked
    kept = {r["doc_id"] for r in trees.drop_low_quality(docs, labels).collect()} - {300, 301}
    assert kept == {i for i in range(300) if i % 3}
    verdict = rules.rejecting_rule(rules.train_rules(docs, labels))
    kept = {r["doc_id"] for r in text_statistics(docs).where(verdict.isNull()).collect()} - {300, 301}
    assert kept == {i for i in range(300) if i % 3}
    assert trees.drop_low_quality(docs, labels.where("false")).count() == 302
    assert rules.train_rules(docs.where("false"), labels) == []


def test_a_rare_language_keeps_its_texts_in_a_small_sample(spark):
    # Made-up texts: three Spanish ones among many English ones.
    rows = [(i, f"the {i} small dogs ran over the hill with them", "en") for i in range(3000)]
    rows += [(9000 + i, "los perros peque\u00f1os corren por la colina", "es") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.train_profiles(docs, max_rows=100)
    assert set(profiles) == {"en", "es"}
    few = language.train_profiles(docs.where("lang = 'es'"))
    assert np.allclose(profiles["es"], few["es"], atol=1e-5)
    assert language.train_profiles(docs.where("lang is null")) == {}


def test_languages(spark):
    draw = random.Random(5)
    own = {"en": "the and with for that this", "es": "que los para con una del", "de": "und der nicht mit von das"}
    rows = [(i, " ".join(draw.choices(own[lang].split(), k=12)), lang) for i in range(150) for lang in [sorted(own)[i % 3]]]
    docs = spark.createDataFrame(rows + [(150, None, "en"), (151, "12 !", "es"), (152, "das und", None)],
                                 "doc_id long, text string, lang string")
    profiles = language.train_profiles(docs.where("doc_id % 4 > 0 or lang is null"))
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, profiles).collect()}
    assert all(got[i] == lang for i, _, lang in rows) and (got[150], got[151], got[152]) == ("und", "und", "de")
    assert {r["lang_pred"] for r in language.identify(docs, {}).collect()} == {"und"}


def test_tool_calls(spark):
    # Made-up conversation: b uses a's result, c and d wait for each other, e is unknown, f has no call.
    calls = [("b", "add", '{"x": {"$ref": "a"}}'), ("a", "add", '{"x": 1}'), ("c", "add", '{"x": {"$ref": "d"}}'),
             ("d", "add", '{"x": {"$ref": "c"}}'), ("e", "none", "{"), ("g", "add", '{"y": true, "x": "1"}')]
    messages = spark.createDataFrame(
        [(1, 0, "assistant", None, calls, None)] + [(1, i, "tool", f"r{x}", None, x) for i, x in enumerate("abcdf", 1)],
        "conv_id long, turn long, role string, text string, "
        "calls array<struct<id:string,name:string,arguments:string>>, call_id string")
    schema = '{"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}}'
    got = {r["call_id"]: r for r in toolcalls.tool_calls(
        messages, spark.createDataFrame([("add", schema)], "name string, schema string")).collect()}
    assert {k: (r["step"], r["faults"]) for k, r in got.items()} == {
        "a": (0, []), "b": (1, []), "c": (None, ["circular references"]), "d": (None, ["circular references"]),
        "e": (0, ["no result", "arguments are not JSON"]), "f": (None, ["no call"]),
        "g": (0, ["no result", "arguments.x is not integer"])}
    assert got["a"]["json"] == '{"arguments":{"x":1},"id":"a","name":"add","result":"ra"}'


@pytest.mark.parametrize("schema, good, bad", [
    ({"minimum": 1, "maximum": 3}, [1, 3, "x"], [0, 4]), ({"exclusiveMinimum": 1, "multipleOf": 0.1}, [1.1], [1, 1.15]),
    ({"minimum": 1, "exclusiveMinimum": True, "multipleOf": 2}, [2], [1, 3, float("inf")]),
    ({"const": 1}, [1, 1.0], [True, 2]), ({"pattern": "^a[$]?$"}, ["a", "a$", 5], ["ab", "a\n"]),
    ({"minLength": 2, "maxLength": 3}, ["ab"], ["a", "abcd"]), ({"enum": [0, "a"]}, [0, "a"], [False]),
    ({"minItems": 1, "maxItems": 2, "uniqueItems": True}, [[1], [1, True]], [[], [1, 1], [1, 2, 3]]),
    ({"anyOf": [{"type": "string"}, {"minimum": 5}]}, ["a", 5], [4]), ({"not": {"type": "null"}}, [1], [None]),
    ({"oneOf": [{"minimum": 1}, {"maximum": 3}]}, [0, 4], [2]), ({"contains": {"const": 1}}, [[0, 1]], [[0]]),
    ({"$ref": "#/$defs/n", "$defs": {"n": {"items": {"$ref": "#/$defs/n"}, "type": "array"}}}, [[[]]], [[1], 1]),
    ({"if": {"required": ["a"]}, "then": {"required": ["b"]}}, [{}, {"a": 1, "b": 1}], [{"a": 1}]),
    ({"additionalProperties": {"type": "string"}, "patternProperties": {"^n": {"type": "integer"}}},
     [{"a": "x", "n1": 1}], [{"a": 1}, {"n1": "x"}]),
    ({"format": "date"}, [], ["x"]), ({"$ref": "other.json"}, [], [1]), ({"$ref": "#"}, [], [1]),
    ({"properties": {"a": {"pattern": "("}}}, [], [{"a": "x"}, {}])])
def test_schema_keywords(schema, good, bad):
    assert [v for v in good if toolcalls.schema_faults(v, schema)] == []
    assert [v for v in bad if not toolcalls.schema_faults(v, schema)] == []


def test_tool_calls_whose_ids_restart(spark):
    # Made-up conversation: x is called in three turns, the first time without a result; one call and one result lack an id.
    def call(call_id, n):
        return [(call_id, "add", n)]

    rows = [(1, 0, "assistant", None, call("x", "0"), None), (1, 1, "assistant", None, call("x", "1"), None),
            (1, 2, "tool", "r1", None, "x"), (1, 3, "assistant", None, call("x", '{"$ref": "x"}') + call("x", "4"), None),
            (1, 4, "tool", "r3", None, "x"), (1, 5, "tool", "r4", None, "x"), (1, 6, "tool", "extra", None, "x"),
            (1, 7, "assistant", None, call(None, "7"), None), (1, 8, "tool", "r8", None, None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, "
                                           "calls array<struct<id:string,name:string,arguments:string>>, call_id string")
    found = toolcalls.tool_calls(messages, spark.createDataFrame([("add", "{}")], "name string, schema string")).collect()
    got = {(r["turn"], r["place"], json.loads(r["json"])["result"]): (r["step"], r["faults"]) for r in found}
    twice = "id used twice"
    assert len(found) == 7 and got == {
        (0, 0, None): (0, ["no result", twice]), (1, 0, "r1"): (0, [twice]), (3, 0, "r3"): (1, [twice]),
        (3, 1, "r4"): (0, [twice]), (None, None, "extra"): (None, ["no call", twice]),
        (7, 0, None): (0, ["no id", "no result"]), (None, None, "r8"): (None, ["no id", "no call"])}


def test_near_duplicates_that_share_an_id_or_have_none(spark):
    a, b, c = DOCS[0][1], DOCS[1][1], DOCS[2][1]
    docs = spark.createDataFrame([(1, a), (1, b), (2, b), (None, a), (None, c), (None, c)], "doc_id long, text string")
    kept = [tuple(r) for r in simhash.drop_near_duplicates(docs).collect()]
    assert len(kept) == 3 and set(kept) == {(1, a), (1, b), (None, c)}


def test_rows_that_share_an_id(spark):
    text = DOCS[28][1]
    docs = spark.createDataFrame([(1, text), (1, text), (1, "other text"), (None, text), (None, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert decontaminate.contamination(docs, items).where("contaminated").count() == 3
    assert simhash.near_duplicate_groups(docs).count() == 5
    assert suffixes.without_repeats(docs).where("size(removed) > 0").count() == 3
    assert lines.drop_common_lines(docs, min_docs=3).count() == 5
