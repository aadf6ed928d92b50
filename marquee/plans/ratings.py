"""Rating and catalog jobs: popularity, per-movie and per-user summaries,
genre and year roll-ups, catalog checks, current ratings and loaders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.parsing import genre_list, release_year, trimmed_title
from marquee.operators.joins import attach_names, bounded_broadcast
from marquee.operators.summaries import count_by_key, top_k, top_k_per_group
from marquee.plans.common import load, log, run_dir, utc_date
from marquee.session import fresh_dir
from marquee.sources.rounds import RoundStore
from marquee.sources.sinks import write_bucketed, write_table


def _ratings(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return load(spark, data_dir, "ratings", *cols)


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "movies", "movie_id", "title")


# ---------------------------------------------------------------- popularity

def popular_movies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most-rated movie ids by rating rows; equal counts go to the larger id."""
    counts = count_by_key(_ratings(spark, data_dir, "movie_id"), "movie_id")
    return top_k(counts, [F.col("n").desc(), F.col("movie_id").desc()], k)


POPULAR_MOVIES_SQL = """
SELECT movie_id, count(*)::BIGINT AS n
FROM ratings GROUP BY movie_id
ORDER BY n DESC, movie_id DESC LIMIT 20
"""


def popular_movies_named(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most-rated movies with titles; titles are attached before ranking
    and break ties (descending, NULL last), then the larger id wins."""
    counts = count_by_key(_ratings(spark, data_dir, "movie_id"), "movie_id")
    named = attach_names(counts, _titles(spark, data_dir))
    ranked = top_k(named, [F.col("n").desc(), F.col("title").desc_nulls_last(),
                           F.col("movie_id").desc()], k)
    return ranked.select("movie_id", "title", "n")


POPULAR_MOVIES_NAMED_SQL = """
SELECT c.movie_id, m.title, c.n
FROM (SELECT movie_id, count(*)::BIGINT AS n FROM ratings GROUP BY movie_id) c
LEFT JOIN movies m USING (movie_id)
ORDER BY c.n DESC, m.title DESC NULLS LAST, c.movie_id DESC LIMIT 20
"""


def popularity_leaders(spark: SparkSession, data_dir: str, k: int = 10, preview_rows: int = 20,
                       out_dir: str | None = None) -> DataFrame:
    """A written preview of the most-rated ids, then the first k of it, named.

    Names are attached after ranking, so the catalog lookup touches k rows.
    """
    folder = run_dir(spark, "popularity_leaders", out_dir)
    counts = count_by_key(_ratings(spark, data_dir, "movie_id"), "movie_id")
    order = [F.col("n").desc(), F.col("movie_id").desc()]
    write_table(top_k(counts, order, preview_rows), f"{folder}/preview")
    preview = spark.read.parquet(f"{folder}/preview")
    leaders = top_k(preview, order, k)
    named = attach_names(leaders, _titles(spark, data_dir))
    return named.select("movie_id", "title", "n")


POPULARITY_LEADERS_SQL = """
SELECT c.movie_id, m.title, c.n
FROM (SELECT movie_id, count(*)::BIGINT AS n FROM ratings GROUP BY movie_id
      ORDER BY n DESC, movie_id DESC LIMIT 10) c
LEFT JOIN movies m USING (movie_id)
"""


def popular_by_distinct_raters(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k movies with the most distinct raters; equal values go to the larger id."""
    raters = (_ratings(spark, data_dir, "movie_id", "user_id")
              .groupBy("movie_id").agg(F.count_distinct("user_id").alias("raters")))
    ranked = top_k(raters, [F.col("raters").desc(), F.col("movie_id").desc()], k)
    return attach_names(ranked, _titles(spark, data_dir)).select("movie_id", "title", "raters")


POPULAR_BY_DISTINCT_RATERS_SQL = """
SELECT c.movie_id, m.title, c.raters
FROM (SELECT movie_id, count(DISTINCT user_id)::BIGINT AS raters FROM ratings
      GROUP BY movie_id ORDER BY raters DESC, movie_id DESC LIMIT 20) c
LEFT JOIN movies m USING (movie_id)
"""


def top_rated_movies(spark: SparkSession, data_dir: str, min_ratings: int = 100,
                     k: int = 20) -> DataFrame:
    """Highest mean rating among movies with at least ``min_ratings`` non-null ratings."""
    stats = (_ratings(spark, data_dir, "movie_id", "rating")
             .where(F.col("rating").isNotNull())
             .groupBy("movie_id")
             .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
             .where(F.col("n_ratings") >= min_ratings))
    ranked = top_k(stats, [F.col("mean_rating").desc(), F.col("n_ratings").desc(),
                           F.col("movie_id").asc()], k)
    return (attach_names(ranked, _titles(spark, data_dir))
            .select("movie_id", "title", "n_ratings", "mean_rating"))


TOP_RATED_MOVIES_SQL = """
SELECT s.movie_id, m.title, s.n_ratings, s.mean_rating
FROM (SELECT movie_id, count(*)::BIGINT AS n_ratings, avg(rating) AS mean_rating
      FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
      HAVING count(*) >= 100
      ORDER BY mean_rating DESC, n_ratings DESC, movie_id ASC LIMIT 20) s
LEFT JOIN movies m USING (movie_id)
"""


# ---------------------------------------------------------------- per-movie and per-user

def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, non-null ratings, distinct raters, mean, min and max rating per movie."""
    return (_ratings(spark, data_dir, "movie_id", "user_id", "rating")
            .groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_ratings"),
                 F.count_distinct("user_id").alias("n_users"),
                 F.avg("rating").alias("mean_rating"), F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating")))


MOVIE_RATING_STATS_SQL = """
SELECT movie_id, count(*)::BIGINT AS n_rows, count(rating)::BIGINT AS n_ratings,
       count(DISTINCT user_id)::BIGINT AS n_users, avg(rating) AS mean_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings GROUP BY movie_id
"""


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct movies, first and last rating time and mean rating per user."""
    return (_ratings(spark, data_dir)
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("movie_id").alias("n_movies"),
                 F.min("rated_at").alias("first_at"), F.max("rated_at").alias("last_at"),
                 F.avg("rating").alias("mean_rating")))


USER_ACTIVITY_SQL = """
SELECT user_id, count(*)::BIGINT AS n_rows, count(DISTINCT movie_id)::BIGINT AS n_movies,
       min(rated_at) AS first_at, max(rated_at) AS last_at, avg(rating) AS mean_rating
FROM ratings GROUP BY user_id
"""


def monthly_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct raters and distinct movies per UTC calendar month."""
    month = F.trunc(utc_date("rated_at"), "month").alias("month")
    return (_ratings(spark, data_dir, "user_id", "movie_id", "rated_at")
            .groupBy(month)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users"),
                 F.count_distinct("movie_id").alias("n_movies")))


MONTHLY_RATING_COUNTS_SQL = """
SELECT date_trunc('month', timezone('UTC', rated_at))::DATE AS month,
       count(*)::BIGINT AS n_rows, count(DISTINCT user_id)::BIGINT AS n_users,
       count(DISTINCT movie_id)::BIGINT AS n_movies
FROM ratings GROUP BY 1
"""


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each non-null star value for every movie."""
    rated = _ratings(spark, data_dir, "movie_id", "rating").where(F.col("rating").isNotNull())
    return count_by_key(rated, ["movie_id", "rating"])


RATING_HISTOGRAM_SQL = """
SELECT movie_id, rating, count(*)::BIGINT AS n
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id, rating
"""


def user_history(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    """Every ratings row of one user, with titles, as stored."""
    rows = _ratings(spark, data_dir).where(F.col("user_id") == F.lit(user_id))
    return (attach_names(rows, _titles(spark, data_dir))
            .select("movie_id", "title", "rating", "rated_at"))


USER_HISTORY_SQL = """
SELECT r.movie_id, m.title, r.rating, r.rated_at
FROM ratings r LEFT JOIN movies m USING (movie_id) WHERE r.user_id = 1
"""


# ---------------------------------------------------------------- catalog roll-ups

def _per_movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie partial sums, so catalog roll-ups join and explode one row per movie."""
    return (_ratings(spark, data_dir, "movie_id", "rating")
            .groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("rating").alias("rated"),
                 F.sum("rating").alias("rating_sum")))


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "movies", "movie_id", "title", "genres")


def popular_movies_per_genre(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most-rated movies of each catalog genre (equal counts: larger id first)."""
    counts = count_by_key(_ratings(spark, data_dir, "movie_id"), "movie_id")
    catalog = bounded_broadcast(_catalog(spark, data_dir))
    per_genre = (counts.join(catalog, "movie_id")
                 .select(F.explode(genre_list("genres")).alias("genre"), "movie_id", "title", "n"))
    ranked = top_k_per_group(per_genre, ["genre"], [F.col("n").desc(), F.col("movie_id").desc()], k)
    return ranked.select("genre", F.col("rank").cast("int"), "movie_id", "title", "n")


POPULAR_MOVIES_PER_GENRE_SQL = """
WITH c AS (SELECT movie_id, count(*)::BIGINT AS n FROM ratings GROUP BY movie_id),
g AS (SELECT unnest(string_split(m.genres, '|')) AS genre, c.movie_id, m.title, c.n
      FROM c JOIN movies m USING (movie_id) WHERE m.genres <> '(no genres listed)'),
r AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY n DESC, movie_id DESC) AS rank FROM g)
SELECT genre, rank::INTEGER AS rank, movie_id, title, n FROM r WHERE rank <= 10
"""


def genre_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows, distinct movies and mean rating per catalog genre.

    Ratings are first summed per movie, so only one row per movie is joined
    to the catalog and multiplied by its genres.
    """
    totals = _per_movie_totals(spark, data_dir)
    catalog = bounded_broadcast(_catalog(spark, data_dir).select("movie_id", "genres"))
    per_genre = (totals.join(catalog, "movie_id")
                 .select(F.explode(genre_list("genres")).alias("genre"), "movie_id", "rows",
                         "rated", "rating_sum"))
    return (per_genre.groupBy("genre")
            .agg(F.sum("rows").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_movies"),
                 F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("mean_rating")))


GENRE_RATING_COUNTS_SQL = """
WITH g AS (SELECT unnest(string_split(m.genres, '|')) AS genre, m.movie_id
           FROM movies m WHERE m.genres <> '(no genres listed)')
SELECT g.genre, count(*)::BIGINT AS n_rows, count(DISTINCT r.movie_id)::BIGINT AS n_movies,
       avg(r.rating) AS mean_rating
FROM ratings r JOIN g USING (movie_id) GROUP BY g.genre
"""


def release_year_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rated movies, rating rows and mean rating per release year."""
    totals = _per_movie_totals(spark, data_dir)
    years = bounded_broadcast(
        _catalog(spark, data_dir)
        .select("movie_id", release_year("title").alias("year"))
        .where(F.col("year").isNotNull()))
    return (totals.join(years, "movie_id")
            .groupBy("year")
            .agg(F.count(F.lit(1)).alias("n_movies"), F.sum("rows").cast("bigint").alias("n_rows"),
                 F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("mean_rating")))


RELEASE_YEAR_POPULARITY_SQL = """
WITH y AS (SELECT movie_id,
                  TRY_CAST(regexp_extract(regexp_replace(title, '^\\s+|\\s+$', '', 'g'),
                                          '\\(([0-9]{4})\\)$', 1) AS INTEGER) AS year
           FROM movies)
SELECT y.year, count(DISTINCT r.movie_id)::BIGINT AS n_movies, count(*)::BIGINT AS n_rows,
       avg(r.rating) AS mean_rating
FROM ratings r JOIN y USING (movie_id) WHERE y.year IS NOT NULL GROUP BY y.year
"""


def cold_start_movies(spark: SparkSession, data_dir: str, min_ratings: int = 5) -> DataFrame:
    """Catalog movies with fewer than ``min_ratings`` non-null ratings (none included)."""
    counts = (_ratings(spark, data_dir, "movie_id", "rating")
              .where(F.col("rating").isNotNull())
              .groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")))
    return (_titles(spark, data_dir).join(counts, "movie_id", "left")
            .select("movie_id", "title", F.coalesce("n", F.lit(0)).alias("n"))
            .where(F.col("n") < min_ratings))


COLD_START_MOVIES_SQL = """
SELECT m.movie_id, m.title, coalesce(c.n, 0)::BIGINT AS n
FROM movies m LEFT JOIN (SELECT movie_id, count(*) AS n FROM ratings
                         WHERE rating IS NOT NULL GROUP BY movie_id) c USING (movie_id)
WHERE coalesce(c.n, 0) < 5
"""


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movie ids absent from the catalog, with their rows and distinct raters.

    The anti-join runs against a broadcast of the catalog ids before any
    shuffle, so only orphan rows reach the aggregate.
    """
    ids = bounded_broadcast(load(spark, data_dir, "movies", "movie_id"))
    orphans = _ratings(spark, data_dir, "movie_id", "user_id").join(ids, "movie_id", "left_anti")
    return (orphans.groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users")))


ORPHAN_RATINGS_SQL = """
SELECT movie_id, count(*)::BIGINT AS n_rows, count(DISTINCT user_id)::BIGINT AS n_users
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
"""


# ---------------------------------------------------------------- approximate summaries

def approx_distinct_raters(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per movie.

    ``rsd = 0.01`` keeps every estimate well inside 5% of the exact count
    (five standard errors) while each group's sketch stays a fixed ~13 KB.
    """
    return (_ratings(spark, data_dir, "movie_id", "user_id")
            .groupBy("movie_id")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("raters_estimate")))


def approx_median_rating(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate (lower) median of the non-null ratings of every movie.

    The quantile sketch has rank error at most ``1/accuracy`` of a movie's
    ratings and is merged across partial aggregates, so a movie with a large
    share of the rows is summarised on the map side.
    """
    return (_ratings(spark, data_dir, "movie_id", "rating")
            .where(F.col("rating").isNotNull())
            .groupBy("movie_id")
            .agg(F.percentile_approx("rating", 0.5, accuracy).alias("median_estimate")))


# ---------------------------------------------------------------- current ratings

def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """The winning row of every (user, movie): latest ``rated_at``, then larger rating.

    One aggregate with ``max`` over a ``(rated_at, rating)`` struct: partial
    per task, so repeated and re-rated pairs collapse before the shuffle.
    """
    best = F.max(F.struct("rated_at", "rating")).alias("best")
    return (ratings.where(F.col("rating").isNotNull())
            .groupBy("user_id", "movie_id").agg(best)
            .select("user_id", "movie_id", F.col("best.rating").alias("rating"),
                    F.col("best.rated_at").alias("rated_at")))


def latest_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the current rating of every (user, movie) pair."""
    folder = run_dir(spark, "latest_ratings", out_dir)
    current = latest_per_pair(_ratings(spark, data_dir))
    write_table(current, f"{folder}/current")
    return spark.read.parquet(f"{folder}/current")


LATEST_RATINGS_SQL = """
SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, movie_id
"""


class StoredRatings:
    """A table of current ratings in ``folder`` that later ratings are merged into.

    Rows are filed in buckets by a hash of the user. A merge writes a new
    version of the buckets that it touches and of no others; the table is each
    bucket's newest version. A merge that dies leaves the table as it was.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 256):
        self.store, self.buckets = RoundStore(spark, folder), buckets

    def _current(self) -> DataFrame:
        schema = "user_id long, movie_id long, rating double, rated_at timestamp, bucket int"
        table, seen = self.store.read([], schema), set()
        for version in reversed(self.store.completed()):
            rows = self.store.read([version], schema)
            own = {r["bucket"] for r in rows.select("bucket").distinct().collect()} - seen
            if own:
                table = table.unionByName(rows.where(F.col("bucket").isin(own)))
            seen |= own
        return table

    def read(self) -> DataFrame:
        return self._current().drop("bucket")

    def merge(self, increment: DataFrame) -> None:
        """Insert new pairs; an existing one takes the incoming row if that is later, then larger.

        Merging the same rows again changes nothing.
        """
        bucket = F.pmod(F.xxhash64("user_id"), F.lit(self.buckets)).cast("int")
        increment = increment.where(F.col("rating").isNotNull())
        touched = [r[0] for r in increment.select(bucket).distinct().collect()]
        known = self._current().where(F.col("bucket").isin(touched)).drop("bucket")
        merged = latest_per_pair(known.unionByName(increment.select(known.columns)))
        done = self.store.completed()
        # Several tasks write a bucket when the session has more partitions than there are buckets.
        tasks = int(self.store.spark.conf.get("spark.sql.shuffle.partitions"))
        part = F.pmod(F.xxhash64("movie_id"), F.lit(-(-tasks // self.buckets)))
        self.store.write(done[-1].number + 1 if done else 0,
                         merged.withColumn("bucket", bucket).repartition(tasks, "bucket", part)
                         .sortWithinPartitions("bucket"))


def upsert_ratings(spark: SparkSession, data_dir: str,
                   cutoff: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
                   out_dir: str | None = None) -> DataFrame:
    """Store current ratings before ``cutoff`` unless stored already, then merge the later rows."""
    table = StoredRatings(spark, run_dir(spark, "upsert_ratings", out_dir))
    ratings = _ratings(spark, data_dir)
    at = F.lit(cutoff).cast("timestamp")
    if not table.store.completed():
        table.merge(ratings.where(F.col("rated_at") < at))
    table.merge(ratings.where(F.col("rated_at") >= at))
    return table.read()


def rating_sessions(spark: SparkSession, data_dir: str, gap_hours: int = 24) -> DataFrame:
    """Each user's ratings in sessions that a gap of ``gap_hours`` or more parts.

    ``(user_id, started_at, ended_at, n_ratings, n_movies)``. Exact repeated
    rows count once. Ratings are first summed in slots as long as the gap, which
    never cut a session; only a user's slots are put in order, so a very active
    user's ratings are never all in one task. Most sessions lie in one slot. Only those
    that go on into the next slots need their movies compared between slots.
    """
    gap, keys = gap_hours * 3_600_000_000, ["user_id", "slot"]
    micros, parts = F.unix_micros("rated_at"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = _ratings(spark, data_dir).dropna(subset=["user_id", "rated_at"])
    # Kept in buckets: the rows are shuffled here and not again.
    slots = write_bucketed(rows.withColumn("slot", F.floor(micros / F.lit(gap))).repartition(parts, *keys).distinct()
                           .groupBy(*keys, "movie_id")
                           .agg(F.min(micros).alias("low"), F.max(micros).alias("high"), F.count(F.lit(1)).alias("n")),
                           fresh_dir(spark, "rating-slots"), keys, parts)
    in_order = Window.partitionBy("user_id").orderBy("slot")
    opens = F.col("low") - F.lag("high").over(in_order) >= gap
    totals = [F.max("high").alias("high"), F.sum("n").alias("n_ratings")]
    sessions = (slots.groupBy(*keys).agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n"),
                                         F.count(F.lit(1)).alias("movies"))
                .withColumn("opens", F.when(F.coalesce(opens, F.lit(True)), F.col("low")))
                .withColumn("session", F.last("opens", ignorenulls=True).over(in_order))
                .groupBy("user_id", "session")
                .agg(*totals, F.sum("movies").alias("n_movies"), F.min("slot").alias("first"), F.max("slot").alias("last")))
    # A session leaves out no slot between its first and its last one.
    long = sessions.where("first < last").select("user_id", "session", F.explode(F.sequence("first", "last")).alias("slot"))
    movies = (slots.join(long, keys).groupBy("user_id", "session", "movie_id")
              .agg(F.max("high").alias("high"), F.sum("n").alias("n")))
    found = sessions.where("first = last").drop("first", "last").unionByName(
        movies.groupBy("user_id", "session").agg(*totals, F.count(F.lit(1)).alias("n_movies")))
    return found.select("user_id", F.timestamp_micros("session").alias("started_at"),
                        F.timestamp_micros("high").alias("ended_at"), "n_ratings", "n_movies")


RATING_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM ratings),
m AS (SELECT *, CASE WHEN rated_at - lag(rated_at) OVER w < INTERVAL 24 HOURS THEN 0 ELSE 1 END AS opens
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY rated_at)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY rated_at
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM m)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*)::BIGINT AS n_ratings,
       count(DISTINCT movie_id)::BIGINT AS n_movies
FROM s GROUP BY user_id, session
"""


def rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(cohort, months_later, active_users, cohort_users, share)``: who still rates how long after the first month.

    A cohort are the users whose first rating falls into the month. Each user is
    reduced to the months with a rating before anything is shuffled.
    """
    day = utc_date("rated_at")
    month = F.year(day) * 12 + F.month(day) - 1
    users = (_ratings(spark, data_dir, "user_id", "rated_at").groupBy("user_id")
             .agg(F.collect_set(month).alias("months")).withColumn("first", F.array_min("months")))
    active = (users.select("first", F.explode("months").alias("month"))
              .groupBy("first", (F.col("month") - F.col("first")).alias("months_later"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # Every user of a cohort is active in its first month.
    whole = F.max("active_users").over(Window.partitionBy("first"))
    return active.select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort"),
        F.col("months_later").cast("int"), "active_users", whole.alias("cohort_users"),
        (F.col("active_users") / whole).alias("share"))


RATER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', timezone('UTC', rated_at))::DATE AS month FROM ratings),
f AS (SELECT user_id, min(month) AS cohort FROM m GROUP BY user_id),
c AS (SELECT cohort, count(*) AS cohort_users FROM f GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, month)::INTEGER AS months_later, count(*)::BIGINT AS active_users,
       any_value(cohort_users)::BIGINT AS cohort_users, count(*) / any_value(cohort_users) AS share
FROM m JOIN f USING (user_id) JOIN c USING (cohort) GROUP BY 1, 2
"""


# ---------------------------------------------------------------- loaders

def load_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate ratings: quarantine bad ones with a reason, write the clean table.

    A rating is bad when null, outside 0.5..5.0 or not a multiple of 0.5.
    Exact repeated good rows collapse to one; re-ratings are all kept. The
    counts read, written and quarantined are written as a one-row report.
    """
    folder = run_dir(spark, "load_ratings", out_dir)
    ratings = _ratings(spark, data_dir)
    r = F.col("rating")
    reason = (F.when(r.isNull(), F.lit("null rating"))
              .when((r < 0.5) | (r > 5.0), F.lit("rating out of range"))
              .when(F.floor(r * 2) != r * 2, F.lit("rating not a half star")))
    tagged = ratings.withColumn("reason", reason)
    # Counts are observed while the two tables are written: no extra scans.
    seen, kept = Observation("ratings_read"), Observation("ratings_written")
    read = tagged.observe(seen, F.count(F.lit(1)).alias("read"),
                          F.count("reason").alias("quarantined"))
    write_table(read.where(F.col("reason").isNotNull()), f"{folder}/quarantine")
    clean = tagged.where(F.col("reason").isNull()).drop("reason").distinct()
    write_table(clean.observe(kept, F.count(F.lit(1)).alias("written")), f"{folder}/clean")
    counts = {**seen.get, **kept.get}
    report = spark.createDataFrame([(counts["read"], counts["written"], counts["quarantined"])],
                                   "read long, written long, quarantined long")
    write_table(report, f"{folder}/report")
    log.info("load_ratings: %s", counts)
    return spark.read.parquet(f"{folder}/clean")


LOAD_RATINGS_SQL = """
SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings
WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0 AND floor(rating * 2) = rating * 2
"""


def load_movie_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the catalog into ``(movie_id, title, year, genres)`` and write it.

    Fails when a movie_id occurs twice, since every join on the catalog
    relies on one row per id.
    """
    folder = run_dir(spark, "load_movie_catalog", out_dir)
    movies = load(spark, data_dir, "movies")
    repeated = movies.groupBy("movie_id").count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"movie_id {repeated[0]['movie_id']} occurs more than once in the catalog")
    clean = movies.select("movie_id", trimmed_title("title").alias("title"),
                          release_year("title").alias("year"),
                          genre_list("genres").alias("genres"))
    write_table(clean, f"{folder}/catalog")
    return spark.read.parquet(f"{folder}/catalog")


LOAD_MOVIE_CATALOG_SQL = """
SELECT movie_id, regexp_replace(title, '^\\s+|\\s+$', '', 'g') AS title,
       TRY_CAST(regexp_extract(regexp_replace(title, '^\\s+|\\s+$', '', 'g'),
                               '\\(([0-9]{4})\\)$', 1) AS INTEGER) AS year,
       CASE WHEN genres = '(no genres listed)' THEN []::VARCHAR[]
            ELSE string_split(genres, '|') END AS genres
FROM movies
"""


def _in_slots(rows: DataFrame, key: str, busy: DataFrame) -> DataFrame:
    """``rows`` brought together by ``key`` and ``slot``: the hour for ``busy`` keys, 0 for all others."""
    hour = F.floor(F.unix_micros("rated_at") / F.lit(3_600_000_000))
    return (rows.join(busy.withColumn("busy", F.lit(True)), key, "left")
            .withColumn("slot", F.when(F.col("busy"), hour).otherwise(F.lit(0))).drop("busy").repartition(key, "slot"))


def _with_past(rows: DataFrame, key: str, name: str, hourly: DataFrame) -> DataFrame:
    """``rows`` with ``<name>_n`` and ``<name>_mean``: number and mean of the same ``key``'s earlier ratings.

    Rows of one key and slot are ordered together; ``hourly`` has the number and sum of the ratings
    in each slot of the busy keys, from which the totals of earlier slots are taken.
    """
    hours = Window.partitionBy(key).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    past = hourly.select(key, "slot", *[F.sum(c).over(hours).alias(f"past_{c}") for c in ("n", "total")])
    # By instant, and strictly earlier: ratings given at the same time do not see each other.
    within = Window.partitionBy(key, "slot").orderBy(F.unix_micros("rated_at")).rangeBetween(
        Window.unboundedPreceding, -1)
    inside = rows.withColumn("n", F.count(F.lit(1)).over(within)).withColumn("total", F.sum("rating").over(within))
    n = F.col("n") + F.coalesce("past_n", F.lit(0))
    total = F.coalesce("total", F.lit(0)) + F.coalesce("past_total", F.lit(0))
    return (inside.join(past, [key, "slot"], "left").withColumn(f"{name}_n", n)
            .withColumn(f"{name}_mean", F.when(F.col(f"{name}_n") > 0, total / F.col(f"{name}_n")))
            .drop("slot", "n", "total", "past_n", "past_total"))


def rating_history_features(spark: SparkSession, data_dir: str, busy_rows: int = 1_000_000) -> DataFrame:
    """Every rating with the number and mean of its movie's and its user's earlier ratings.

    Models trained on these columns see nothing that was unknown when the
    rating was given. Null ratings are left out and repeated rows count once.

    The rows are shuffled once by movie and once by user. Movies and users with more than
    ``busy_rows`` ratings are spread over many tasks by the hour, and running totals taken over
    the sums of their hours.
    """
    columns = ["user_id", "movie_id", "rating", "rated_at"]
    rated = (load(spark, data_dir, "ratings", *columns).where(F.col("rating").isNotNull())
             .dropna(subset=["user_id", "movie_id", "rated_at"]))
    busy = {key: bounded_broadcast(count_by_key(rated, key).where(F.col("n") > busy_rows).select(key), materialize=True)
            for key in ("movie_id", "user_id")}
    hourly = {key: _in_slots(rated.join(keys, key, "left_semi"), key, keys).distinct().groupBy(key, "slot")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")) for key, keys in busy.items()}
    movies = _with_past(_in_slots(rated, "movie_id", busy["movie_id"]).distinct(), "movie_id", "movie", hourly["movie_id"])
    users = _with_past(_in_slots(movies, "user_id", busy["user_id"]), "user_id", "user", hourly["user_id"])
    return users.select(*columns, "movie_n", "movie_mean", "user_n", "user_mean")


RATING_HISTORY_FEATURES_SQL = """
WITH r AS (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL)
SELECT *, count(*) OVER m AS movie_n, avg(rating) OVER m AS movie_mean,
       count(*) OVER u AS user_n, avg(rating) OVER u AS user_mean
FROM r WINDOW
  m AS (PARTITION BY movie_id ORDER BY epoch_us(rated_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
  u AS (PARTITION BY user_id ORDER BY epoch_us(rated_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
