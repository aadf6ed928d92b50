"""Raw-format readers: round trips through files and malformed input."""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F

from marquee import sources as S
from marquee.functions.formatting import format_rows, plain_decimal
from marquee.functions.text import ascii_words, hashtags
from marquee.operators.joins import remove_stop_words


def write_text(path, lines, encoding="utf-8"):
    data = "\n".join(lines) + "\n"
    path.write_bytes(data.encode(encoding) if isinstance(data, str) else data)
    return str(path)


def test_read_lines_round_trip(spark, tmp_path, data_dir):
    lines = [r["line"] for r in spark.read.parquet(f"{data_dir}/graph_lines.parquet").orderBy("line_no").collect()]
    path = write_text(tmp_path / "graph.txt", lines)
    assert [r["value"] for r in S.read_lines(spark, path).collect()] == lines


def test_read_delimited_picks_and_casts(spark, tmp_path):
    path = write_text(tmp_path / "w.csv", ["S1,18000101,PRCP,3,,,E,", "S2,18000101,TMIN,-7,,,E,"])
    rows = S.read_delimited(spark, path, [(0, "station_id", "string"), (2, "kind", "string"),
                                          (3, "value", "double")]).collect()
    assert [tuple(r) for r in rows] == [("S1", "PRCP", 3.0), ("S2", "TMIN", -7.0)]


@pytest.mark.parametrize("line", ["7,1,abc", "7,1"])
def test_read_delimited_fails_on_bad_required_field(spark, tmp_path, line):
    path = write_text(tmp_path / "p.csv", [line])
    df = S.read_delimited(spark, path, [(0, "customer_id", "bigint"), (2, "amount", "decimal(18,2)")])
    with pytest.raises(Exception):
        df.collect()


def test_purchases_round_trip(spark, tmp_path, data_dir):
    table = spark.read.parquet(f"{data_dir}/purchases.parquet").where("amount IS NOT NULL")
    folder = str(tmp_path / "purchases")
    table.write.csv(folder)
    back = S.read_delimited(spark, folder, [(0, "customer_id", "bigint"), (1, "product_id", "bigint"),
                                            (2, "amount", "decimal(18,2)")])
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_catalog_round_trip(spark, tmp_path, data_dir):
    movies = spark.read.parquet(f"{data_dir}/movies.parquet").where("title IS NOT NULL")
    folder = str(tmp_path / "movies")
    movies.write.csv(folder, header=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False,
                     ignoreTrailingWhiteSpace=False)
    back = S.read_catalog(spark, folder)
    assert back.exceptAll(movies).count() == 0 and movies.exceptAll(back).count() == 0


def test_catalog_quotes_blanks_and_bad_bytes(spark, tmp_path):
    # Made-up catalog lines, one with an invalid UTF-8 byte.
    raw = (b'movie_id,title,genres\n1,"Harbor, The (1990)",A\n\n'
           b'2,"Say ""Hi"" (2001)",C\n3,Caf\xe9,D\n')
    path = tmp_path / "c.csv"
    path.write_bytes(raw)
    got = {r["movie_id"]: r["title"] for r in S.read_catalog(spark, str(path)).collect()}
    assert got == {1: "Harbor, The (1990)", 2: 'Say "Hi" (2001)', 3: "Caf�"}


def test_piped_catalog(spark, tmp_path):
    # Made-up catalog lines; the second has too few fields.
    path = write_text(tmp_path / "u.item", ["1|Paper Moons (1995)|01-Jan-1995", "2", "3|Quiet Harbour (1995)"])
    got = [tuple(r) for r in S.read_piped_catalog(spark, path).orderBy("movie_id").collect()]
    assert got == [(1, "Paper Moons (1995)"), (3, "Quiet Harbour (1995)")]


def test_ratings_csv(spark, tmp_path):
    path = write_text(tmp_path / "r.csv", ["userId,movieId,rating,timestamp", "1,31,2.5,1260759144"])
    row = S.read_ratings(spark, path).first()
    assert (row["user_id"], row["movie_id"], row["rating"]) == (1, 31, 2.5)


def test_adjacency_and_names(spark, tmp_path):
    # Made-up graph and name lines, some deliberately malformed.
    adj = write_text(tmp_path / "g.txt", ["1 2 ", "1 3", "2 1  4", "x 5", "", "6"])
    got = sorted((r["id"], list(r["neighbors"])) for r in S.read_adjacency(spark, adj).collect())
    assert got == [(1, [2]), (1, [3]), (2, [1, 4]), (6, [])]
    names = write_text(tmp_path / "n.txt", ['1 "ALPHA, ONE"', 'x "BAD"', "2"])
    assert [tuple(r) for r in S.read_vertex_names(spark, names).collect()] == [(1, "ALPHA, ONE")]


def test_labeled_points_round_trip(spark, tmp_path, data_dir):
    points = spark.read.parquet(f"{data_dir}/regression_points.parquet").select("label", "x").dropna()
    folder = str(tmp_path / "points")
    points.write.csv(folder)
    back = S.read_labeled_points(spark, folder)
    assert back.exceptAll(points).count() == 0 and points.exceptAll(back).count() == 0


def test_word_list_round_trip(spark, tmp_path, data_dir):
    words = spark.read.parquet(f"{data_dir}/stop_words.parquet")
    path = write_text(tmp_path / "stop.txt", [r["word"] for r in words.collect()])
    back = S.read_word_list(spark, path)
    assert sorted(r["word"] for r in back.collect()) == sorted({r["word"] for r in words.collect()})


def test_similarities_written_in_pair_order(spark, tmp_path):
    sims = spark.createDataFrame([(2, 3, 0.5, 1), (1, 9, 0.1, 2), (1, 2, 0.9, 3)],
                                 "item_a long, item_b long, score double, strength long")
    folder = S.write_similarities(sims, str(tmp_path / "sims"), fmt="csv")
    back = spark.read.csv(folder, header=True, inferSchema=True).collect()
    assert [(r["item_a"], r["item_b"]) for r in back] == [(1, 2), (1, 9), (2, 3)]


def test_words_fixture(spark):
    df = spark.createDataFrame([("The cat's hat\nwell-known  CAT, don't 42 café",)], "text string")
    words = [r["word"] for r in df.select(F.explode(ascii_words("text")).alias("word")).collect()]
    assert words == ["the", "cats", "hat", "wellknown", "cat", "dont", "caf"]
    stops = spark.createDataFrame([("the",), ("don't",), ("The",)], "word string")
    kept = remove_stop_words(df.select(F.explode(ascii_words("text")).alias("word")), stops)
    assert sorted(r["word"] for r in kept.collect()) == ["caf", "cat", "cats", "dont", "hat", "wellknown"]


def test_hashtag_fixture(spark):
    df = spark.createDataFrame([("#a #A #a",), ("x#a #a, #",), (None,)], "text string")
    tags = [r["t"] for r in df.select(F.explode(hashtags("text")).alias("t")).collect()]
    assert tags == ["#a", "#A", "#a", "#a,", "#"]


def test_report_formatting(spark):
    df = spark.createDataFrame([(45, decimal.Decimal("3309.38")), (7, decimal.Decimal("-0.50"))],
                               "customer_id long, total decimal(28,2)")
    got = [r[0] for r in df.select(F.concat(F.lit("Customer "), F.col("customer_id").cast("string"),
                                            F.lit(" spent "), plain_decimal("total"))).collect()]
    assert got == ["Customer 45 spent 3309.38", "Customer 7 spent -0.50"]
    assert df.select(format_rows("%d:%.1f", "customer_id", F.col("total").cast("double"))).first()[0] == "45:3309.4"


def test_sizing_conf():
    from marquee.session import sizing_conf

    conf = sizing_conf(100 * 2**40)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert sizing_conf(1)["spark.sql.shuffle.partitions"] == "8"
