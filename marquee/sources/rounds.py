"""Committed tables of iterative and incremental jobs.

A job that advances in numbered steps (graph rounds, stream micro-batches)
writes each step's table into its own attempt folder and then a one-row
marker naming it. Readers see only steps with a marker, so a step that died
half-written is invisible, and a step that is replayed after its marker
exists is skipped. Nothing is ever overwritten or deleted.

A job with very many steps replaces its list of markers now and then: tables of
old steps are merged, and the new list opens a new marker folder. A restart reads
only the newest folder, however long the job has run.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


_MARKER = "round int, attempt string, rows long, path string, first int, level int"


@dataclass
class Round:
    """A committed table: that of step ``number``, or a merged one of steps ``first`` to ``number``."""
    number: int
    attempt: str
    rows: int
    path: str
    metrics: dict = field(default_factory=dict)
    first: int | None = None
    level: int = 0      # how often its rows have been merged

    @property
    def first_number(self) -> int:
        return self.number if self.first is None else self.first

    def marker(self) -> tuple:
        return self.number, self.attempt, self.rows, self.path, self.first, self.level


class RoundStore:
    """Round tables of one iterative run, kept below ``state_dir``.

    A round is complete once its marker row exists; tables of unfinished
    attempts are ignored (and left in place).
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self._done: list[Round] | None = None
        self._folder = 0

    def _markers(self, folder: int) -> str:
        return f"{self.state_dir}/rounds" + (f"-{folder}" if folder else "")

    def _opened(self, folder: int) -> bool:
        try:
            return not self.spark.read.schema(_MARKER).parquet(f"{self._markers(folder)}/live").isEmpty()
        except AnalysisException:
            return False

    def _newest_folder(self) -> int:
        """The last marker folder; they are numbered without gaps, so a bisection finds it."""
        low, high = 0, 1
        while self._opened(high):
            low, high = high, 2 * high
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self._opened(middle) else (low, middle)
        return low

    def completed(self) -> list[Round]:
        """Committed tables in order. Markers are read once; a store has one writer."""
        if self._done is None:
            self._folder = self._newest_folder()
            try:
                rows = self.spark.read.schema(_MARKER).parquet(f"{self._markers(self._folder)}/*").collect()
            except AnalysisException:
                rows = []
            self._done = sorted((Round(r["round"], r["attempt"], r["rows"], r["path"], first=r["first"],
                                       level=r["level"] or 0) for r in rows), key=lambda r: r.number)
        return list(self._done)

    def _mark(self, rounds: list[Round], path: str, mode: str) -> None:
        self.spark.createDataFrame([r.marker() for r in rounds], _MARKER).coalesce(1).write.mode(mode).parquet(path)

    def _table(self, number: int, df: DataFrame, metrics: dict[str, Column] | None = None) -> Round:
        attempt = uuid.uuid4().hex
        path = f"{self.state_dir}/tables/r{number:05d}_{attempt}"
        observed = Observation(f"step_{number}_{attempt}")
        extra = [c.alias(name) for name, c in (metrics or {}).items()]
        (df.observe(observed, F.count(F.lit(1)).alias("rows"), *extra)
         .write.mode("errorifexists").parquet(path))
        return Round(number, attempt, observed.get["rows"], path, observed.get)

    def write(self, number: int, df: DataFrame,
              metrics: dict[str, Column] | None = None) -> Round:
        """Write step ``number`` and commit it.

        The row count (and any extra ``metrics``) is observed while writing,
        so no second pass over the step's table is needed.
        """
        before = self.completed()
        done = self._table(number, df, metrics)
        self._mark([done], f"{self._markers(self._folder)}/r{number:05d}_{done.attempt}", "errorifexists")
        self._done = sorted([*before, done], key=lambda r: r.number)
        return done

    def replace(self, rounds: list[Round]) -> None:
        """Make ``rounds`` (one or more) the committed tables, in a new marker folder."""
        self.completed()
        # A stopped run may have left this folder without a list, so it need not be new.
        self._mark(rounds, f"{self._markers(self._folder + 1)}/live", "append")
        self._folder += 1
        self._done = sorted(rounds, key=lambda r: r.number)

    def merge(self, fan_in: int, file_rows: int = 5_000_000) -> None:
        """Merge the tables of each level that has ``fan_in`` of them into one of the next level.

        With n steps written, about ``fan_in`` tables for each power of ``fan_in``
        in n stay listed, and a row is written once for each of these powers.
        """
        live, level = self.completed(), 0
        while len(old := [r for r in live if r.level == level]) >= fan_in:
            files = 1 + sum(r.rows for r in old) // file_rows
            new = self._table(old[-1].number, self.read(old).coalesce(files))
            new.first = old[0].first_number
            new.level = level = level + 1
            live = [r for r in live if r not in old] + [new]
        if level:
            self.replace(live)

    def read(self, rounds: list[Round], schema=None) -> DataFrame:
        """Union of the given committed steps (with ``schema``, also when empty)."""
        if schema is not None:
            if not rounds:
                return self.spark.createDataFrame([], schema)
            return self.spark.read.schema(schema).parquet(*[r.path for r in rounds])
        return self.spark.read.parquet(*[r.path for r in rounds])

    def find(self, number: int) -> Round | None:
        """The committed table that holds step ``number``, if any."""
        return next((r for r in self.completed() if r.first_number <= number <= r.number), None)
