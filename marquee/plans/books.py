"""Word-frequency jobs over book lines, outside a stop-word list."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.text import ascii_words
from marquee.operators.joins import remove_stop_words
from marquee.operators.summaries import count_by_key, top_k, top_k_per_group
from marquee.plans.common import load, run_dir
from marquee.sources.sinks import stored, write_table
from marquee.sources.text import default_stop_words


def trim_lines(lines: DataFrame, start: int = 0, stop: int | None = None) -> DataFrame:
    """Keep lines with ``start <= line_no < stop`` in every book (front and back matter cut)."""
    kept = lines.where(F.col("line_no") >= start)
    return kept.where(F.col("line_no") < stop) if stop is not None else kept


def _stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    try:
        return load(spark, data_dir, "stop_words")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return default_stop_words(spark)


def book_words(spark: SparkSession, data_dir: str, start: int = 0,
               stop: int | None = None) -> DataFrame:
    """``(book_id, word)`` for every kept token outside the stop list.

    Each line is tokenised on its own; stop words are removed by an
    anti-join against a broadcast of the (small, checked) stop list. A data
    folder without a ``stop_words`` table gets Spark's English list.
    """
    lines = trim_lines(load(spark, data_dir, "book_lines", "book_id", "line_no", "text"),
                       start, stop)
    tokens = lines.select("book_id", F.explode(ascii_words("text", newline_splits=False)).alias("word"))
    return remove_stop_words(tokens, _stop_words(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, start: int = 0, stop: int | None = None,
              k: int = 20) -> DataFrame:
    """The k most frequent words over all books; equal counts go to the larger word."""
    counts = count_by_key(book_words(spark, data_dir, start, stop).select("word"), "word")
    return top_k(counts, [F.col("n").desc(), F.col("word").desc()], k)


_TOKENS_SQL = """
WITH t AS (SELECT book_id, unnest(string_split(lower(regexp_replace(text, '[^A-Za-z ]', '', 'g')), ' ')) AS word
           FROM book_lines),
w AS (SELECT book_id, word FROM t WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words))
"""

TOP_WORDS_SQL = _TOKENS_SQL + """
SELECT word, count(*)::BIGINT AS n FROM w GROUP BY word ORDER BY n DESC, word DESC LIMIT 20
"""


def word_counts(spark: SparkSession, data_dir: str, start: int = 0, stop: int | None = None,
                out_dir: str | None = None) -> DataFrame:
    """The full vocabulary ``(word, n)``, written as a table."""
    folder = run_dir(spark, "word_counts", out_dir)
    counts = count_by_key(book_words(spark, data_dir, start, stop).select("word"), "word")
    write_table(counts, f"{folder}/vocabulary")
    return spark.read.parquet(f"{folder}/vocabulary")


WORD_COUNTS_SQL = _TOKENS_SQL + """
SELECT word, count(*)::BIGINT AS n FROM w GROUP BY word
"""


def word_counts_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(book_id, word, n)``: occurrences of each word within each book."""
    return count_by_key(book_words(spark, data_dir), ["book_id", "word"])


WORD_COUNTS_PER_BOOK_SQL = _TOKENS_SQL + """
SELECT book_id, word, count(*)::BIGINT AS n FROM w GROUP BY book_id, word
"""


def top_words_per_book(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent words of each book, ranked 1..k (ties to the larger word)."""
    counts = count_by_key(book_words(spark, data_dir), ["book_id", "word"])
    ranked = top_k_per_group(counts, ["book_id"], [F.col("n").desc(), F.col("word").desc()], k)
    return ranked.select("book_id", F.col("rank").cast("int"), "word", "n")


TOP_WORDS_PER_BOOK_SQL = _TOKENS_SQL + """
SELECT book_id, rank::INTEGER AS rank, word, n FROM (
  SELECT book_id, word, count(*)::BIGINT AS n,
         row_number() OVER (PARTITION BY book_id ORDER BY count(*) DESC, word DESC) AS rank
  FROM w GROUP BY book_id, word) WHERE rank <= 20
"""


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of each book's vocabulary size (within 5% at ``rsd=0.01``)."""
    return (book_words(spark, data_dir).groupBy("book_id")
            .agg(F.approx_count_distinct("word", rsd).cast("double").alias("words_estimate")))


def distinctive_words_per_book(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """``(book_id, rank, word, n, books, weight)``: the k words that set each book apart from the others.

    A word's weight is its count in the book times the logarithm of all books
    over those that have it. Words of every book weigh nothing and are left out.
    """
    counts = count_by_key(book_words(spark, data_dir), ["book_id", "word"])
    counts = stored(counts, "book-words")
    total = counts.select("book_id").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("books")).where(F.col("books") < total)
    weighed = counts.join(spread, "word").withColumn(
        "weight", F.col("n") * F.log(F.lit(float(total)) / F.col("books")))
    ranked = top_k_per_group(weighed, ["book_id"], [F.round("weight", 6).desc(), F.col("word").desc()], k)
    return ranked.select("book_id", F.col("rank").cast("int"), "word", "n", "books", "weight")


DISTINCTIVE_WORDS_PER_BOOK_SQL = _TOKENS_SQL + """,
c AS (SELECT book_id, word, count(*)::BIGINT AS n FROM w GROUP BY book_id, word),
b AS (SELECT word, count(*)::BIGINT AS books FROM c GROUP BY word),
x AS (SELECT book_id, word, n, books, n * ln((SELECT count(DISTINCT book_id) FROM c) / books) AS weight
      FROM c JOIN b USING (word) WHERE books < (SELECT count(DISTINCT book_id) FROM c))
SELECT book_id, rank::INTEGER AS rank, word, n, books, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY round(weight, 6) DESC, word DESC) AS rank FROM x)
WHERE rank <= 20
"""


# Lines of a book that one task puts in order.
BLOCK_LINES = 10_000


def _word_pairs(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """``(first_word, second_word)`` for every two tokens in a row, line breaks ignored.

    ``lines`` holds ``(book_id, line_no, words)`` without empty lists. Pairs
    within a line need no shuffle. For those across a break only the outer words
    of each line are ordered, in blocks of a book, then the blocks' last words,
    so that no task holds a long book.
    """
    inside = lines.select(F.explode(F.arrays_zip(
        F.expr("slice(words, 1, size(words) - 1)").alias("first_word"),
        F.expr("slice(words, 2, size(words) - 1)").alias("second_word"))).alias("p")).select("p.*")
    ends = lines.select("book_id", F.floor(F.col("line_no") / block_lines).alias("block"), "line_no",
                        F.col("words")[0].alias("second_word"), F.element_at("words", -1).alias("last"))
    block = Window.partitionBy("book_id", "block").orderBy("line_no")
    blocks = (ends.groupBy("book_id", "block").agg(F.max_by("last", "line_no").alias("last"))
              .select("book_id", "block", F.lag("last").over(
                  Window.partitionBy("book_id").orderBy("block")).alias("carried")))
    breaks = ends.withColumn("before", F.lag("last").over(block))
    within = breaks.where(F.col("before").isNotNull()).select(F.col("before").alias("first_word"), "second_word")
    between = (breaks.where(F.col("before").isNull()).join(blocks, ["book_id", "block"])
               .where(F.col("carried").isNotNull()).select(F.col("carried").alias("first_word"), "second_word"))
    return inside.unionByName(within).unionByName(between)


def common_phrases(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """``(first_word, second_word, n, lift)``: word pairs that follow each other more often than by chance.

    ``lift`` is how many times more often than if all words of the books stood
    in random order. Pairs with a stop word are left out, but stop words keep
    their places, so the words around one are no pair.
    """
    words = ascii_words("text", newline_splits=False)
    lines = (load(spark, data_dir, "book_lines", "book_id", "line_no", "text")
             .select("book_id", "line_no", words.alias("words")).where(F.size("words") > 0))
    counts = stored(count_by_key(lines.select(F.explode("words").alias("word")), "word", "c"), "phrase-words")
    total = counts.agg(F.sum("c")).first()[0] or 0
    pairs, stops = _word_pairs(lines), _stop_words(spark, data_dir)
    for side in ("first_word", "second_word"):
        pairs = remove_stop_words(pairs, stops, side)
    phrases = count_by_key(pairs, ["first_word", "second_word"]).where(F.col("n") >= min_count)
    for side, name in (("first_word", "c1"), ("second_word", "c2")):
        phrases = phrases.join(counts.select(F.col("word").alias(side), F.col("c").cast("double").alias(name)), side)
    lift = F.col("n") * F.lit(float(total)) / (F.col("c1") * F.col("c2"))
    return phrases.select("first_word", "second_word", "n", lift.alias("lift")).where(F.col("lift") > 1)


COMMON_PHRASES_SQL = """
WITH l AS (SELECT book_id, line_no,
                  string_split(lower(regexp_replace(text, '[^A-Za-z ]', '', 'g')), ' ') AS words FROM book_lines),
t AS (SELECT book_id, line_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM l),
o AS (SELECT word AS first_word, lead(word) OVER (PARTITION BY book_id ORDER BY line_no, place) AS second_word
      FROM t WHERE word <> ''),
c AS (SELECT first_word AS word, count(*)::DOUBLE AS c FROM o GROUP BY ALL),
p AS (SELECT first_word, second_word, count(*)::BIGINT AS n FROM o
      WHERE second_word IS NOT NULL AND first_word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
        AND second_word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL) GROUP BY ALL)
SELECT p.first_word, p.second_word, p.n, p.n * (SELECT sum(c) FROM c) / (a.c * b.c) AS lift
FROM p JOIN c a ON a.word = p.first_word JOIN c b ON b.word = p.second_word
WHERE p.n >= 5 AND p.n * (SELECT sum(c) FROM c) / (a.c * b.c) > 1
"""
