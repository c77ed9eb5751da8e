"""Token ids in files of wavelet matrices, with access, counting and occurrence lookup.

A wavelet matrix stores one bit-plane per bit of the ids, highest first.  Each plane holds
that bit of every id, and the ids go to the next plane with those of bit 0 in front.
Counts of ones before every block (the rank directory) turn any position or occurrence
into a few look-ups per plane, without unpacking the rest.

Documents are spread over files by ranges of ``doc_id``.  A file row holds one wavelet
matrix over whole documents, and the ids and ends of these documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import slices, utf8_values
from ledgerwatch.llm.tokens import encoder

#: Bits between two entries of the rank directory.
BLOCK = 512
ROW = pa.schema([("part", pa.int64()), ("n_tokens", pa.int64()), ("n_bits", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                 ("ends", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary()))])
ROW_SCHEMA = ("part long, n_tokens long, n_bits int, doc_ids array<long>, ends array<long>, "
              "planes array<binary>, ranks array<binary>")


class WaveletMatrix:
    """A sequence of ids below ``2 ** len(planes)``; ``planes`` and ``ranks`` are what a file row holds."""

    def __init__(self, n: int, planes: list[bytes], ranks: list[bytes]):
        self.n = n
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, "<u4") for r in ranks]  # ones before each block, then all ones

    @classmethod
    def build(cls, ids: np.ndarray, n_bits: int) -> "WaveletMatrix":
        planes, ranks = [], []
        ids = ids.astype(np.uint16 if n_bits <= 16 else np.uint32)
        for level in reversed(range(n_bits)):
            ones = (ids & ids.dtype.type(1 << level)) != 0
            packed = np.packbits(ones)
            per_byte = np.bitwise_count(np.pad(packed, (0, -len(packed) % (BLOCK // 8))))
            per_block = per_byte.reshape(-1, BLOCK // 8).sum(1, dtype=np.uint32)
            planes.append(packed.tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(per_block)]).astype("<u4").tobytes())
            ids = np.concatenate([np.compress(~ones, ids), np.compress(ones, ids)])
        return cls(len(ids), planes, ranks)

    def _ones(self, level: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        plane, block = self.planes[level], at // BLOCK
        some = plane[block * BLOCK // 8:at // 8 + 1]
        inside = int(np.bitwise_count(some[:at // 8 - block * BLOCK // 8]).sum())
        if at % 8:
            inside += (int(plane[at // 8]) >> 8 - at % 8).bit_count()
        return int(self.ranks[level][block]) + inside

    def _zeros(self, level: int) -> int:
        return self.n - int(self.ranks[level][-1])

    def access(self, at: int) -> int:
        """The id at a position."""
        found = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[at // 8]) >> 7 - at % 8 & 1
            before = self._ones(level, at)
            at = self._zeros(level) + before if bit else at - before
            found = found << 1 | bit
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id before ``end`` lie after the last plane."""
        begin = 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, begin), self._ones(level, end)
            if token >> len(self.planes) - 1 - level & 1:
                begin, end = self._zeros(level) + a, self._zeros(level) + b
            else:
                begin, end = begin - a, end - b
        return begin, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often an id occurs before ``end``, or at all."""
        if token >> len(self.planes):
            return 0
        begin, end = self._range(token, self.n if end is None else end)
        return end - begin

    def find(self, token: int, k: int) -> int | None:
        """The position of the occurrence ``k`` of an id, from 0; None if there are fewer."""
        if not 0 <= k < self.count(token):
            return None
        at = self._range(token, self.n)[0] + k
        for level in reversed(range(len(self.planes))):
            bit, zeros = token >> len(self.planes) - 1 - level & 1, self._zeros(level)
            at = self._select(level, bit, at - zeros if bit else at)
        return at

    def _select(self, level: int, bit: int, k: int) -> int:
        """The position of the one or zero number ``k`` of a plane, from 0."""
        ranks = self.ranks[level]
        before = ranks if bit else np.arange(len(ranks), dtype=np.int64) * BLOCK - ranks
        block = int(np.searchsorted(before[:-1], k, side="right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8:(block + 1) * BLOCK // 8])
        return block * BLOCK + int(np.flatnonzero(bits == bit)[k - int(before[block])])

    def tokens(self) -> np.ndarray:
        """All ids, unpacked from the last plane up."""
        ids = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[level], count=self.n).astype(bool)
            above, zeros = np.empty_like(ids), self._zeros(level)
            above[~ones] = ids[:zeros]
            above[ones] = ids[zeros:] | ids.dtype.type(1 << len(self.planes) - 1 - level)
            ids = above
        return ids.astype("<u4")


def write_index(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, tokens_per_row: int = 1 << 22) -> None:
    """Encodes whole texts, ends each document with ``end_id``, and writes them in ascending ``doc_id`` order to a new folder.

    A row holds about ``tokens_per_row`` ids, at least one document.  A null or empty text is
    the end id alone; rows without ``doc_id`` come first; rows that repeat are kept, ordered by a
    hash of their text.  An empty table gives an index without documents.  Other columns don't
    take part.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_path), end_id.to_bytes(4, "little")
        n_bits = max(encode.tokenizer.get_vocab_size() - 1, end_id).bit_length()
        part, doc_ids, kept, size = TaskContext.get().partitionId() << 32, [], [], 0

        def row() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(kept), "<u4"), n_bits)
            ends = np.cumsum([len(k) // 4 for k in kept])
            values = [part, matrix.n, n_bits, doc_ids, ends, [p.tobytes() for p in matrix.planes], [r.tobytes() for r in matrix.ranks]]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, ROW)], schema=ROW)

        for batch in slices(batches, 256):
            texts = [(t or b"").decode() for t in utf8_values(batch.column(1))]
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode.encode_all(texts)):
                doc_ids.append(doc_id)
                kept.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= tokens_per_row:
                    yield row()
                    part, doc_ids, kept, size = part + 1, [], [], 0
        if kept:
            yield row()

    (documents.select("doc_id", "text", F.xxhash64("text").alias("tie"))
     .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
     .mapInArrow(run, ROW_SCHEMA).write.option("compression", "zstd").parquet(path))


def read_documents(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Every document of an index: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` (of its little-endian unsigned 32-bit ids) and, if ``with_ids``, ``ids`` as such bytes."""
    index = spark.read.schema(ROW_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for millions of ids
    starts = index.select("part", "n_tokens").select(
        F.col("part").alias("of"), F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            ids = WaveletMatrix(row["n_tokens"], row["planes"], row["ranks"]).tokens().tobytes()
            ends = row["ends"]
            own = [ids[4 * a:4 * b] for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([
                pa.array([row["part"]] * len(own), pa.int64()), pa.array(row["doc_ids"], pa.int64()),
                pa.array([0, *ends[:-1]], pa.int64()), pa.array([len(x) // 4 for x in own], pa.int64()),
                pa.array([zlib.crc32(x) for x in own], pa.int64()),
                pa.array(own if with_ids else [None] * len(own), pa.binary())],
                names=["part", "doc_id", "at", "n_tokens", "ids_crc32", "ids"])

    found = index.mapInArrow(run, "part long, doc_id long, at long, n_tokens long, ids_crc32 long, ids binary")
    found = found.join(starts, found.part == starts.of).select(
        "doc_id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32", "ids")
    return found if with_ids else found.drop("ids")


def read_matrices(spark: SparkSession, path: str) -> DataFrame:
    """The file rows, for look-ups with ``WaveletMatrix(n_tokens, planes, ranks)``."""
    return spark.read.schema(ROW_SCHEMA).parquet(path)
