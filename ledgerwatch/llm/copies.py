"""Exact deduplication of documents by Grace hashing.

* Each scan task puts its documents into an open-addressing table that compares complete
  texts.  Of equal texts in a task only the first goes on, with how many there are, so a text
  that fills a third of the corpus costs one row in each task.
* The texts that go on are dealt by hash to buckets, as many as it takes for each to fit the
  memory of a task.  Spark's shuffle writes the spill files, so a lost executor costs no data.
* Each bucket fills a table of its own.  Texts that find no room there are dealt again, by
  another hash, until none is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.components import stored
from ledgerwatch.llm.tables import free_name, slices, utf8_values

#: Bytes of different texts in the table of one task.
TABLE_BYTES = 96 << 20
#: Bytes of text dealt to one bucket.
BUCKET_BYTES = 32 << 20
#: Documents in the table of one scan task.
DOCUMENTS_HELD = 100_000

COPIES = pa.schema([
    ("doc_id", pa.int64()), ("row", pa.int64()), ("first", pa.int64()), ("sha256", pa.binary()), ("hash", pa.int64()),
    ("text", pa.large_binary()), ("n", pa.int64()), ("top_id", pa.int64()), ("top_row", pa.int64())])
COPIES_SQL = "doc_id long, row long, first long, sha256 binary, hash long, text binary, n long, top_id long, top_row long"


class TextTable:
    """Numbers different texts from 0, with open addressing.  Texts are equal only if they are so byte for byte."""

    def __init__(self):
        self.slots, self.hashes, self.texts, self.bytes = [-1] * 1024, [], [], 0

    def slot_of(self, own: int, text: bytes) -> int:
        """The slot that holds ``text``, or the empty one where it belongs."""
        mask = len(self.slots) - 1
        at = own & mask
        while (k := self.slots[at]) >= 0 and (self.hashes[k] != own or self.texts[k] != text):
            at = at + 1 & mask
        return at

    def find(self, own: int, text: bytes) -> int:
        """The number of ``text``, whose hash is ``own``, or -1."""
        return self.slots[self.slot_of(own, text)]

    def add(self, own: int, text: bytes) -> int:
        """Takes in a text that isn't in the table yet."""
        number = len(self.texts)
        self.slots[self.slot_of(own, text)] = number
        self.hashes.append(own)
        self.texts.append(text)
        self.bytes += len(text)
        if 2 * len(self.texts) > len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            mask = len(self.slots) - 1
            for k, own in enumerate(self.hashes):
                at = own & mask
                while self.slots[at] >= 0:
                    at = at + 1 & mask
                self.slots[at] = k
        return number


def later(a: tuple, b: tuple) -> tuple:
    """Which of two (doc_id, row) stays: the larger id, then the larger row; a null id is the smallest."""
    return max(a, b, key=lambda r: (r[0] is not None, r))


def within_tasks(documents: DataFrame) -> DataFrame:
    """A row for each document, with the ``first`` row of its text in the task.  That row has the text and totals of its copies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        table, rows, totals = TextTable(), [], []

        def grouped() -> Iterator[pa.RecordBatch]:
            out = [(doc_id, at, totals[k][0], sha, table.hashes[k], *((table.texts[k], *totals[k][1:]) if at == totals[k][0] else (None,) * 4))
                   for doc_id, at, k, sha in rows]
            for start in range(0, len(out), 1000):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out[start:start + 1000]), COPIES)], schema=COPIES)

        for batch in slices(batches, 256):
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8_values(batch.column(1))):
                text = text or b""
                own = xxhash.xxh3_64_intdigest(text) - (1 << 63)
                k = table.find(own, text)
                if k < 0:
                    k = table.add(own, text)
                    totals.append([row, 0, doc_id, row])
                total = totals[k]
                total[1] += 1
                total[2:] = later((total[2], total[3]), (doc_id, row))
                rows.append((doc_id, row, k, hashlib.sha256(text).digest()))
                row += 1
            if len(rows) >= DOCUMENTS_HELD or table.bytes >= TABLE_BYTES:
                yield from grouped()
                table, rows, totals = TextTable(), [], []
        yield from grouped()

    return documents.select("doc_id", "text").mapInArrow(run, COPIES_SQL)


def united(texts: DataFrame, room: int) -> DataFrame:
    """Rows ``first, n, top_id, top_row`` with the totals of all equal texts in a bucket.

    Texts that find no room in the bucket's table come back as they are, with text and hash.
    """
    schema = pa.schema([COPIES.field(c) for c in ("first", "hash", "text", "n", "top_id", "top_row")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, members, totals = TextTable(), [], []
        for batch in slices(batches, 256):
            left = []
            columns = [batch.column(c).to_pylist() for c in ("first", "hash", "text", "n", "top_id", "top_row")]
            for number, (first, own, text, n, *top) in enumerate(zip(*columns)):
                k = table.find(own, text)
                if k < 0 and table.bytes and table.bytes + len(text) > room:
                    left.append(number)
                    table.bytes = room  # the table takes no more, so all copies of a text meet in one place
                elif k < 0:
                    table.add(own, text)
                    members.append([first])
                    totals.append([n, *top])
                else:
                    members[k].append(first)
                    totals[k] = [totals[k][0] + n, *later(tuple(totals[k][1:]), tuple(top))]
            if left:
                yield pa.RecordBatch.from_arrays([pa.array([c[k] for k in left], f.type) for c, f in zip(columns, schema)], schema=schema)
        table.texts = []
        out = [(first, None, None, *total) for firsts, total in zip(members, totals) for first in firsts]
        for start in range(0, len(out), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out[start:start + 10_000]), schema)], schema=schema)

    return texts.mapInArrow(run, "first long, hash long, text binary, n long, top_id long, top_row long")


def exact_copies(documents: DataFrame, table_bytes: int = TABLE_BYTES, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for each document.

    ``keep_id`` is the largest ``doc_id`` among the documents with the same text, and
    ``group_size`` says how many they are.  A null text counts as an empty one.  A null
    ``doc_id`` is smaller than all others.  Of rows that are equal in both columns one is kept.
    An empty table gives no rows.  Other columns don't take part.
    """
    rows = stored(within_tasks(documents))
    left = rows.where("text IS NOT NULL").select("first", "hash", "text", "n", "top_id", "top_row")
    groups, level = None, 0
    while True:
        size = left.agg(F.sum(F.octet_length("text"))).first()[0]
        if size is None:
            break
        buckets = 1 + size // bucket_bytes
        found = stored(united(left.repartition(buckets, F.xxhash64("hash", F.lit(level))), table_bytes))
        done = found.where("text IS NULL").select("first", "n", "top_id", "top_row")
        groups, left, level = done if groups is None else groups.union(done), found.where("text IS NOT NULL"), level + 1
    if groups is None:
        groups = left.select("first", "n", "top_id", "top_row")
    return rows.select("doc_id", "row", "first", "sha256").join(groups, "first").select(
        "doc_id", F.col("top_id").alias("keep_id"), F.col("n").alias("group_size"), (F.col("row") == F.col("top_row")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"))


def without_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each text, its own columns and the choice that ``exact_copies`` makes."""
    gone, number = exact_copies(documents), free_name(documents.columns, "text_sha256")
    kept = gone.where("kept").select(F.col("doc_id").alias(f"{number}_id"), F.col("text_sha256").alias(f"{number}_kept"))
    own = documents.withColumn(number, F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    same = F.col("doc_id").eqNullSafe(F.col(f"{number}_id")) & (F.col(number) == F.col(f"{number}_kept"))
    return own.join(kept, same, "left_semi").dropDuplicates([number]).select(*documents.columns)
