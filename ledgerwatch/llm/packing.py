"""Packing token sequences for training with best-fit decreasing.

Each scan task encodes its own documents and packs them, so no text and no token crosses
the network.  Documents longer than a sequence are first cut into full windows.  The rest
goes, longest first, to the open sequence with the least room that still fits.  A segment
tree over remaining capacities finds that sequence in log(capacity) steps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerwatch.llm.tables import slices, utf8_values
from ledgerwatch.llm.tokens import encoder

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")


#: Bytes of ids that a task holds at once.
BYTES_HELD = 96 << 20


class TightestFit:
    """Open sequences by remaining capacity, under a segment tree of which capacities occur."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.occurs = bytearray(2 * self.leaves)
        self.open: dict[int, list[int]] = {}

    def add(self, room: int, sequence: int) -> None:
        self.open.setdefault(room, []).append(sequence)
        node = room + self.leaves
        while node and not self.occurs[node]:
            self.occurs[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """(room, sequence) with the least room of at least ``length``; it is no longer open."""
        node = length + self.leaves
        if not self.occurs[node]:
            while node > 1 and (node & 1 or not self.occurs[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.occurs[2 * node])
        room = node - self.leaves
        found = self.open[room].pop()
        if not self.open[room]:
            self.occurs[node] = 0
            while node > 1 and not self.occurs[node ^ 1]:
                node >>= 1
                self.occurs[node] = 0
        return room, found


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """(sequence, offset) of each piece, for pieces of 1 to ``capacity`` tokens; sequences count from 0."""
    fit, sequences, places = TightestFit(capacity), 0, [(0, 0)] * len(lengths)
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        room, sequence = fit.take(lengths[k]) or (capacity, sequences)
        sequences = max(sequences, sequence + 1)
        places[k] = (sequence, capacity - room)
        if room > lengths[k]:
            fit.add(room - lengths[k], sequence)
    return places


def pack(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1,
         pieces_at_once: int = 100_000, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document: where it starts, its length, and its place in a sequence.

    Every id of every document, and the ``end_id`` after it, lies in exactly one piece.
    ``ids`` holds the piece's little-endian unsigned 32-bit ids if ``with_ids``, else null.
    A task packs ``pieces_at_once`` pieces together, or fewer if it holds ``BYTES_HELD`` of their
    ids, which bounds its memory.  Sequence ids are unique over all tasks.

    A null or empty text is a document of the end id alone.  A null ``doc_id`` stays null;
    rows that repeat are packed each.  An empty table gives no rows.  Other columns don't
    take part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_path), end_id.to_bytes(4, "little")
        first, pieces, held = TaskContext.get().partitionId() << 40, [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first, pieces
            places = best_fit_decreasing([p[2] for p in pieces], capacity)
            columns = [*zip(*((*p[:5], first + s, at, p[5]) for p, (s, at) in zip(pieces, places)))]
            first += max(s for s, _ in places) + 1
            pieces = []
            yield from pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)],
                                            schema=PIECES).to_batches(max_chunksize=10_000)

        for batch in slices(batches, 256):
            texts = [(t or b"").decode() for t in utf8_values(batch.column(1))]
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode.encode_all(texts)):
                ids += end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at:at + 4 * capacity]
                    pieces.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4,
                                   piece if with_ids else None))
                held += len(ids) if with_ids else 0
            if len(pieces) >= pieces_at_once or held >= BYTES_HELD:
                yield from packed()
                held = 0
        if pieces:
            yield from packed()

    return documents.select("doc_id", "text").mapInArrow(run, SCHEMA)
