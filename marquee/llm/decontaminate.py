"""Benchmark passages in training documents, found through a positional inverted index.

The index holds a posting ``(document, place, term)`` for every place where a
document has a term of the benchmark; a term is two adjacent words, which is far
rarer than either alone. A passage is searched from the rarest term of each of
its windows: that term's postings, less its offset in the passage, say where the
passage would start. The other terms' postings are then intersected at those
starts, and unbroken runs of terms are the matches. Every step is a join or an
aggregate, so neither a frequent term nor a frequent passage meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import UPPER, text_key, written
from marquee.operators.joins import bounded_broadcast

WINDOW_WORDS = 13
# Every ASCII character that is neither a letter nor a digit parts words.
GAPS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
_DOC = ["doc_id", "text_key"]
# What stands after the last word of a text or passage.
_END = ""


def words(text: Column) -> Column:
    """The words of a text: ASCII letters in lower case, digits and all characters beyond ASCII."""
    spaced = F.translate(text, UPPER + GAPS, UPPER.lower() + " " * len(GAPS))
    return F.array_remove(F.split(F.coalesce(spaced, F.lit("")), " "), "")


def _terms(rows: DataFrame, text: str, *keep: str | Column) -> DataFrame:
    """One row for each word of ``text``, with its place and the hash of it and the next word.

    One more row, at the place after the last word, has a null term.
    """
    both = rows.select(*keep, words(F.col(text)).alias("words"))
    ended = F.concat("words", F.array(F.lit(_END)))
    both = both.select("*", F.posexplode(F.arrays_zip(
        ended.alias("word"), F.slice(ended, 2, F.size(ended)).alias("next"))).alias("place", "w"))
    return both.select(*[c for c in both.columns if c not in ("words", "place", "w")], "place",
                       F.when(F.col("w.word") != _END, F.xxhash64("w.word", "w.next")).alias("term"),
                       F.when(F.col("w.word") != _END, F.xxhash64("w.word")).alias("word"))


class Passages:
    """The benchmark's passages as terms: ``(item, item_id, n_terms, at, term)``.

    ``item`` numbers different ``(item_id, text)`` rows. A passage of one word
    has that word as its only term; passages without words have none.
    """

    def __init__(self, benchmark: DataFrame, window_words: int = WINDOW_WORDS):
        rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
        terms = _terms(rows, "text", "item_id", F.xxhash64("item_id", "text").alias("item"))
        size = Window.partitionBy("item")
        terms = terms.withColumn("n_words", F.max("place").over(size)).where("term is not null")
        self.terms = written(terms.where((F.col("place") < F.col("n_words") - 1) | (F.col("n_words") == 1))
                             .select("item", "item_id", F.greatest(F.col("n_words") - 1, F.lit(1)).alias("n_terms"),
                                     F.col("place").alias("at"),
                                     (F.col("n_words") == 1).alias("single"),
                                     F.when(F.col("n_words") == 1, F.col("word"))
                                     .otherwise(F.col("term")).alias("term")), "passages")
        self.window_terms = max(1, window_words - 1)

    def run_terms(self) -> Column:
        """Adjacent terms that make a match: those of a window, or all of a shorter passage."""
        return F.least("n_terms", F.lit(self.window_terms))


def index(docs: DataFrame, passages: Passages) -> DataFrame:
    """The stored postings ``(doc_id, text_key, place, term, single)`` of the passages' terms.

    Each row of ``docs`` also has one posting with a null term, whose place is
    its number of words. A null text has no words.
    """
    terms = _terms(docs, "text", "doc_id", text_key(F.col("text")).alias("text_key"))
    wanted = passages.terms.select("term", "single").distinct()
    pairs = wanted.where("not single").select("term", F.lit(True).alias("known"))
    found = terms.join(bounded_broadcast(pairs), "term", "left")
    found = found.where("known or term is null")
    postings = found.select(*_DOC, "place", "term", F.lit(False).alias("single"))
    if not wanted.where("single").isEmpty():
        alone = wanted.where("single").select(F.col("term").alias("word"))
        postings = postings.unionByName(
            terms.join(bounded_broadcast(alone), "word")
            .select(*_DOC, "place", F.col("word").alias("term"), F.lit(True).alias("single")))
    return written(postings, "postings")


def _starts(postings: DataFrame, passages: Passages) -> DataFrame:
    """``(document, item, start)`` where a window's rarest term says a passage would begin."""
    counts = postings.where("term is not null").groupBy("term", "single").agg(F.count(F.lit(1)).alias("n"))
    ranked = passages.terms.join(counts, ["term", "single"], "left")
    # Each term stands in the windows that start up to window_terms - 1 before it.
    ahead = (Window.partitionBy("item").orderBy("at")
             .rowsBetween(0, passages.window_terms - 1))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "term")).over(ahead)
    anchors = (ranked.select("item", "single", "at", "n_terms", rarest.alias("rarest"), "item_id",
                             passages.run_terms().alias("need"))
               .where(F.col("at") + F.col("need") <= F.col("n_terms"))
               .where("rarest.n > 0")
               .select("item", "single", F.col("rarest.at").alias("at"), F.col("rarest.term").alias("term"))
               .distinct())
    return (postings.join(anchors, ["term", "single"])
            .select(*_DOC, "item", (F.col("place") - F.col("at")).alias("start")).distinct())


def phrase_matches(postings: DataFrame, passages: Passages) -> DataFrame:
    """``(doc_id, text_key, item, item_id, first, last)``: the words of each unbroken match.

    A match is a window of a passage, or several that overlap, word for word.
    """
    starts = written(_starts(postings, passages), "starts")
    expected = (starts.join(passages.terms, "item")
                .withColumn("place", F.col("start") + F.col("at")))
    places = postings.where("term is not null")
    met = (expected.alias("e").join(places.alias("p"), (F.col("e.doc_id").eqNullSafe(F.col("p.doc_id")))
                                    & (F.col("e.text_key") == F.col("p.text_key"))
                                    & (F.col("e.place") == F.col("p.place"))
                                    & (F.col("e.term") == F.col("p.term"))
                                    & (F.col("e.single") == F.col("p.single")), "left_semi"))
    alignment = [*_DOC, "item", "start"]
    order = Window.partitionBy(*alignment).orderBy("at")
    runs = (met.withColumn("run", F.col("at") - F.dense_rank().over(order))
            .groupBy(*alignment, "item_id", "single", "run", passages.run_terms().alias("need"))
            .agg(F.min("place").alias("first"), F.max("place").alias("last")))
    return (runs.where(F.col("last") - F.col("first") + 1 >= F.col("need"))
            .withColumn("last", F.col("last") + F.when(F.col("single"), 0).otherwise(1))
            .select(*_DOC, "item", "item_id", "first", "last"))


def _near_starts(postings: DataFrame, passages: Passages, min_share: float) -> DataFrame:
    """``(document, item, start)`` where one of a passage's rarest terms says it would begin.

    Terms that no document has come first in that order. So many terms are taken
    that a text without any of them has less than ``min_share`` of the passage.
    """
    counts = postings.where("term is not null").groupBy("term", "single").agg(F.count(F.lit(1)).alias("n"))
    ranked = passages.terms.join(counts, ["term", "single"], "left")
    rarest = Window.partitionBy("item").orderBy(F.coalesce("n", F.lit(0)), "at")
    anchors = (ranked.withColumn("rank", F.row_number().over(rarest))
               .where(F.col("rank") <= F.col("n_terms") - F.floor(F.col("n_terms") * min_share) + 1)
               .where("n is not null").select("item", "single", "at", "term"))
    return (postings.join(anchors, ["term", "single"])
            .select(*_DOC, "item", (F.col("place") - F.col("at")).alias("start")).distinct())


def proximity_matches(postings: DataFrame, passages: Passages, slack: int = 3,
                      min_share: float = 0.5) -> DataFrame:
    """``(doc_id, text_key, item, item_id, start, share)``: passages found near to word for word.

    ``share`` is the part of a passage's terms that lie within ``slack`` words
    of where they would be if the passage began at ``start``. A start that a
    term gives is moved by up to ``slack`` words to where the share is largest.
    """
    starts = _near_starts(postings, passages, min_share).alias("s").join(passages.terms.alias("t"), "item")
    places = postings.where("term is not null").alias("p")
    off = F.col("p.place") - F.col("start") - F.col("at")
    near = starts.join(places, (F.col("s.doc_id").eqNullSafe(F.col("p.doc_id")))
                       & (F.col("s.text_key") == F.col("p.text_key"))
                       & (F.col("t.term") == F.col("p.term")) & (F.col("t.single") == F.col("p.single"))
                       & (F.abs(off) <= 2 * slack))
    moves = F.sequence(F.greatest(off - slack, F.lit(-slack)), F.least(off + slack, F.lit(slack)))
    passage = [F.col("s.doc_id"), F.col("s.text_key"), "item", "item_id", "start"]
    shares = (near.select(*passage, "n_terms", "at", F.explode(moves).alias("move")).distinct()
              .groupBy(*_DOC, "item", "item_id", "start", "n_terms", "move")
              .agg((F.count(F.lit(1)) / F.col("n_terms")).alias("share"))
              .where(F.col("share") >= min_share))
    best = F.max(F.struct("share", (-F.abs("move")).alias("nearness"), "move")).alias("best")
    return (shares.groupBy(*_DOC, "item", "item_id", "start").agg(best)
            .select(*_DOC, "item", "item_id", (F.col("start") + F.col("best.move")).alias("start"), "best.share")
            .distinct())


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                  min_percent: int = 5) -> DataFrame:
    """How much of each document is benchmark text, one row for each row of ``docs``.

    ``n_words``; ``n_hit``, its words inside matches; ``item_ids``, the matched
    items sorted as strings; and ``contaminated``, true when hit words are at
    least ``min_percent`` of all. Rows with the same id and text count alike.
    """
    passages = Passages(benchmark, window_words)
    postings = index(docs, passages)
    matches = written(phrase_matches(postings, passages), "matches")
    hit = (matches.select(*_DOC, F.explode(F.sequence("first", "last")).alias("place")).distinct()
           .groupBy(*_DOC).agg(F.count(F.lit(1)).alias("n_hit")))
    items = (matches.groupBy(*_DOC).agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    totals = hit.alias("h").join(items.alias("i"), _same("h", "i")).select("h.*", "i.item_ids")
    rows = postings.where("term is null").select(*_DOC, F.col("place").cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (rows.alias("r").join(written(totals, "hits").alias("t"), _same("r", "t"), "left")
            .select("r.doc_id", "r.text_key", "n_words", n_hit.alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias("contaminated")))


def _same(a: str, b: str) -> Column:
    return (F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id"))
            & (F.col(f"{a}.text_key") == F.col(f"{b}.text_key")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                      min_percent: int = 5) -> DataFrame:
    """``docs`` without the documents that :func:`contamination` marks."""
    marked = (contamination(docs, benchmark, window_words, min_percent).where("contaminated")
              .select(*_DOC).distinct())
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    same = (F.col("doc.doc_id").eqNullSafe(F.col("doc_id"))
            & (text_key(F.col("doc.text")) == F.col("text_key")))
    return rows.join(written(marked, "contaminated"), same, "left_anti").select("doc.*")
