"""Token ids on disk as wavelet matrices, one for each shard of documents.

A wavelet matrix keeps one plane of bits for each binary digit of the ids, the
highest first. After each plane the ids are reordered, those with a zero before
those with a one. Counting ones up to a place (rank) and finding the n-th one
(select) then answer which id stands at a place, how often an id occurs in a
stretch, and where, without decoding the shard.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.common import slices, text_key
from marquee.llm.tokens import encoder, tokenizer_text

SHARD_TOKENS = 1 << 20
_SHARD = "part int, shard int, n_tokens long, doc_ids array<long>, lengths array<long>, ids binary"


class WaveletMatrix:
    """Ids behind bit-planes. Places count from 0; arguments may be numbers or arrays of them."""

    def __init__(self, planes: np.ndarray, size: int):
        self.planes, self.size = planes, size  # (digits, 64-bit words)
        ones = np.bitwise_count(planes).astype(np.int64).cumsum(axis=1)
        self.before = np.concatenate([np.zeros((len(planes), 1), dtype=np.int64), ones], axis=1)
        self.zeros = size - self.before[:, -1]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        digits = int(ids.max(initial=0)).bit_length() or 1
        ids = ids.astype(np.uint16 if digits <= 16 else np.uint32)
        planes = np.zeros((digits, len(ids) // 64 + 1), dtype="<u8")
        for i in range(digits):
            ones = (ids & ids.dtype.type(1 << digits - 1 - i)) != 0
            packed = np.packbits(ones, bitorder="little")
            planes[i].view(np.uint8)[:len(packed)] = packed
            ids = np.concatenate([ids.take(np.flatnonzero(~ones)), ids.take(np.flatnonzero(ones))])
        return cls(planes, len(ids))

    def to_bytes(self) -> bytes:
        head = struct.pack("<IQ", len(self.planes), self.size)
        return head + zstandard.ZstdCompressor(level=3).compress(self.planes.tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        digits, size = struct.unpack_from("<IQ", data)
        planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data[12:]), dtype="<u8")
        return cls(planes.reshape(digits, -1), size)

    def _rank(self, plane: int, place):
        """Ones of a plane before ``place``."""
        word, bit = np.asarray(place) // 64, np.asarray(place) % 64
        low = self.planes[plane][word] & ((np.uint64(1) << bit.astype(np.uint64)) - np.uint64(1))
        return self.before[plane][word] + np.bitwise_count(low)

    def _select(self, plane: int, bit: int, nth: np.ndarray) -> np.ndarray:
        """The places of a plane's ``nth`` ones or zeros, counted from 0."""
        before = self.before[plane]
        if not bit:
            before = np.arange(len(before)) * 64 - before
        word = np.searchsorted(before, nth, side="right") - 1
        bits = np.unpackbits(self.planes[plane][word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        upto = (bits == bit).cumsum(axis=1)
        return word * 64 + (upto == (nth - before[word] + 1)[:, None]).argmax(axis=1)

    def access(self, place) -> np.ndarray:
        """The ids at ``place``."""
        place, ids = np.asarray(place, dtype=np.int64), 0
        for i in range(len(self.planes)):
            ones = self._rank(i, place)
            bit = self._rank(i, place + 1) - ones
            place = np.where(bit, self.zeros[i] + ones, place - ones)
            ids = ids * 2 + bit
        return ids

    def _narrow(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where ``token``'s occurrences in a stretch stand after the last plane."""
        if token >> len(self.planes):
            return 0, 0
        for i in range(len(self.planes)):
            a, b = int(self._rank(i, start)), int(self._rank(i, end))
            one = token >> (len(self.planes) - 1 - i) & 1
            start, end = (int(self.zeros[i]) + a, int(self.zeros[i]) + b) if one else (start - a, end - b)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` stands in places ``start`` to ``end``, the end left out."""
        first, last = self._narrow(token, start, self.size if end is None else end)
        return last - first

    def find(self, token: int) -> np.ndarray:
        """All places of ``token``, in order."""
        places = np.arange(*self._narrow(token, 0, self.size))
        for i in reversed(range(len(self.planes))):
            one = token >> (len(self.planes) - 1 - i) & 1
            places = self._select(i, one, places - (int(self.zeros[i]) if one else 0))
        return places

    def decode(self) -> np.ndarray:
        """All ids in order: the planes' reorderings undone from the last to the first."""
        ids = np.zeros(self.size, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for i in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[i].view(np.uint8), bitorder="little")[:self.size].astype(bool)
            back = np.empty_like(ids)
            back[np.flatnonzero(~ones)] = ids[:self.zeros[i]]
            back[np.flatnonzero(ones)] = ids[self.zeros[i]:] | ids.dtype.type(1 << len(self.planes) - 1 - i)
            ids = back
        return ids.astype("<u4")


def write_shards(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0,
                 shard_tokens: int = SHARD_TOKENS) -> None:
    """Write every text's ids, each text's followed by ``end_id``, in ascending order of ``doc_id``.

    A shard is closed by the document that fills ``shard_tokens``, so its size
    is bounded but for one document. Rows without an id come first; rows with
    the same id are ordered by a hash of their text. A null text is empty.
    """
    source = tokenizer_text(docs.sparkSession, tokenizer)

    def sharded(batches):
        words, part, shard = encoder(source), TaskContext.get().partitionId(), 0
        doc_ids, texts, size = [], [], 0

        def closed():
            return pa.RecordBatch.from_pylist([{
                "part": part, "shard": shard, "n_tokens": size, "doc_ids": doc_ids,
                "lengths": [len(t) for t in texts],
                "ids": WaveletMatrix.of(np.concatenate(texts)).to_bytes()}], schema=_ARROW_SHARD)

        for batch in batches:
            for rows in slices(batch):
                for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                    ids = words.encode(text, end_id)
                    doc_ids.append(doc_id)
                    texts.append(ids)
                    size += len(ids)
                    if size >= shard_tokens:
                        yield closed()
                        shard, doc_ids, texts, size = shard + 1, [], [], 0
        if texts:
            yield closed()

    ordered = (docs.select(F.col("doc_id").cast("long"), "text", text_key(F.col("text")).alias("text_key"))
               .repartitionByRange("doc_id", "text_key").sortWithinPartitions("doc_id", "text_key"))
    (ordered.select("doc_id", "text").mapInArrow(sharded, _SHARD)
     .write.mode("errorifexists").parquet(path))


_ARROW_SHARD = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("ids", pa.binary())])


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards below ``path`` with ``start``, the number of ids in all shards before each.

    The driver sees one number for each task that wrote shards.
    """
    shards = spark.read.schema(_SHARD).parquet(path)
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    starts = np.cumsum([0, *(row["n"] for row in totals)]).tolist()
    parts = spark.createDataFrame([(row["part"], s) for row, s in zip(totals, starts)], "part int, first long")
    earlier = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    places = (shards.select("part", "shard", "n_tokens").join(F.broadcast(parts), "part")
              .select("part", "shard", (F.col("first") + F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
                      .alias("start")))
    return shards.join(places, ["part", "shard"])


def read_tokens(shards: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document, decoded from :func:`read_shards`.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included.
    """
    def decoded(batches):
        for batch in batches:
            for row in (r for one in slices(batch, 1) for r in one.to_pylist()):
                ids = WaveletMatrix.from_bytes(row["ids"]).decode()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                for i in range(0, len(ends), 256):
                    spans = list(zip(starts[i:i + 256].tolist(), ends[i:i + 256].tolist()))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][i:i + 256], pa.int64()),
                         pa.array(row["start"] + starts[i:i + 256]), pa.array(row["lengths"][i:i + 256], pa.int64()),
                         pa.array([ids[a:b].tobytes() for a, b in spans], pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])

    return (shards.select("start", "doc_ids", "lengths", "ids")
            .mapInArrow(decoded, "doc_id long, start long, n_tokens long, ids binary"))


def find_token(shards: DataFrame, token: int) -> DataFrame:
    """``(doc_id, place)``: every occurrence of a token id, by its place in the document."""
    def found(batches):
        for batch in batches:
            for row in (r for one in slices(batch, 1) for r in one.to_pylist()):
                places = WaveletMatrix.from_bytes(row["ids"]).find(token)
                ends = np.cumsum(row["lengths"])
                own = np.searchsorted(ends, places, side="right")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["doc_ids"][i] for i in own], pa.int64()),
                     pa.array(places - (ends - row["lengths"])[own], pa.int64())], names=["doc_id", "place"])

    return shards.select("doc_ids", "lengths", "ids").mapInArrow(found, "doc_id long, place long")
