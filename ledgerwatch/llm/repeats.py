"""Removing passages that occurred earlier in the corpus, by relative Lempel-Ziv parsing.

A document is read as a sequence of factors: stretches copied from an earlier place of the
corpus, and new words between them.  Copied stretches of at least ``window`` words go.

* A task indexes a block of documents by all their word windows, and factors the block's
  documents against it.  What repeats within the block stays there.
* Windows that are new in their block are dealt to reference blocks by an anchor, the phrase
  with the smallest hash in the window.  Equal windows have equal anchors, and neighbours
  mostly share theirs, so they travel and match as runs.  A passage leaves each block once,
  however many documents hold it.
* Each reference block factors its runs against all earlier ones.
* For each document, factors from all reference blocks are joined where one ends and the
  next begins, so a copied stretch is found whole even if its parts met different blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.hashing import MIX, WordHashes, mixed
from ledgerwatch.llm.tables import slices, utf8_values

#: Words of an anchor.
ANCHOR = 8
#: Consecutive windows of a document with one anchor.
RUN = np.dtype([("anchor", "<u8"), ("doc", "<i8"), ("tie", "<i4"), ("start", "<u4"), ("count", "<u2")])
#: Windows of a document whose words also stand in an earlier place.
COPY = np.dtype([("doc", "<i8"), ("tie", "<i4"), ("start", "<u4"), ("count", "<u4"), ("source", "<i8"), ("source_start", "<u4")])
NO_ID = -(1 << 63)


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each position on, built from those of powers of two."""
    found, covered, power, size = None, 0, words, 1
    while True:
        if width & size:
            found = power if found is None else mixed(found[:max(0, len(words) - covered - size + 1)] * MIX + power[covered:])
            covered += size
        if covered == width:
            return found[:max(0, len(words) - width + 1)]
        power = mixed(power[:-size] * MIX + power[size:]) if len(power) > size else power[:0]
        size *= 2


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each position on."""
    size, found = 1, values
    while 2 * size <= width:
        found, size = np.minimum(found[:-size], found[size:]) if len(found) > size else found[:0], 2 * size
    return np.minimum(found[:len(values) - width + 1], found[width - size:]) if len(values) >= width else values[:0]


def copies(doc: np.ndarray, tie: np.ndarray, start: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factors windows, given in corpus order, against the earlier ones.

    Returns which windows are new, and the others as ``COPY`` rows: each is the longest run whose
    source also runs on.
    """
    _, first, back = np.unique(key, return_index=True, return_inverse=True)
    source = first[back]
    copied = (doc[source] != doc) | (tie[source] != tie) | (start[source] != start)
    at = np.flatnonzero(copied)
    frm = source[at]
    breaks = np.ones(len(at), bool)
    breaks[1:] = ((doc[at[1:]] != doc[at[:-1]]) | (tie[at[1:]] != tie[at[:-1]]) | (start[at[1:]] != start[at[:-1]] + 1)
                  | (doc[frm[1:]] != doc[frm[:-1]]) | (tie[frm[1:]] != tie[frm[:-1]]) | (start[frm[1:]] != start[frm[:-1]] + 1))
    heads = np.flatnonzero(breaks)
    found = np.empty(len(heads), COPY)
    found["doc"], found["tie"], found["start"] = doc[at[heads]], tie[at[heads]], start[at[heads]]
    found["count"] = np.diff(heads, append=len(at))
    found["source"], found["source_start"] = doc[frm[heads]], start[frm[heads]]
    return ~copied & (source == np.arange(len(key))), found


def _index_block(documents: list[tuple[int, int, np.ndarray]], window: int, blocks: int) -> pa.RecordBatch:
    """Rows for the reference blocks: runs of windows that are new here with their hashes, and the copies found here."""
    documents.sort(key=lambda d: d[:2])
    lengths = np.array([len(words) for *_, words in documents])
    words = np.concatenate([words for *_, words in documents])
    whole = sequence_hashes(words, window)
    anchor = sliding_least(sequence_hashes(words, ANCHOR), window - ANCHOR + 1)
    of, begin = np.repeat(np.arange(len(lengths)), lengths), np.cumsum(lengths) - lengths
    start = np.arange(len(words)) - begin[of]
    inside = np.flatnonzero(start[:len(whole)] + window <= lengths[of[:len(whole)]])
    of, start, whole, anchor = of[inside], start[inside], whole[inside], anchor[inside]
    doc, tie = np.array([d[0] for d in documents])[of], np.array([d[1] for d in documents])[of]
    new, found = copies(doc, tie, start, whole)
    doc, tie, start, whole, anchor = doc[new], tie[new], start[new], whole[new], anchor[new]

    breaks = np.ones(len(doc), bool)
    breaks[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1]) | (tie[1:] != tie[:-1]) | (start[1:] != start[:-1] + 1)
    heads = np.flatnonzero(breaks)
    counts = np.diff(heads, append=len(doc))
    if len(counts) and counts.max() > 65_535:  # one word again and again: cut the run
        breaks[np.arange(len(doc)) - np.repeat(heads, counts) & 32_767 == 0] = True
        heads = np.flatnonzero(breaks)
        counts = np.diff(heads, append=len(doc))
    runs = np.empty(len(heads), RUN)
    for name, values in (("anchor", anchor), ("doc", doc), ("tie", tie), ("start", start)):
        runs[name] = values[heads]
    runs["count"] = counts

    block = (runs["anchor"] % np.uint64(blocks)).astype(np.int32)
    order = np.argsort(block, kind="stable")
    windows = np.repeat(heads[order] - (np.cumsum(counts[order]) - counts[order]), counts[order]) + np.arange(len(doc))
    hashes = whole[windows]
    runs, block = runs[order], block[order]
    edges = np.flatnonzero(np.diff(block, prepend=-1))
    run_ends = np.append(edges[1:], len(block)) if len(edges) else edges
    hash_ends = np.cumsum(runs["count"], dtype=np.int64)[run_ends - 1] if len(edges) else edges

    def binary(data: np.ndarray, ends: np.ndarray, size: int) -> pa.Array:
        offsets = np.concatenate([[0], ends * size, [ends[-1] * size if len(ends) else 0]]).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ends) + 1, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes())])

    home = int(documents[0][0]) % blocks  # the copies only pass through a reference block
    return pa.RecordBatch.from_arrays([
        pa.array(np.append(block[edges], home), pa.int32()), binary(runs, run_ends, RUN.itemsize), binary(hashes, hash_ends, hashes.itemsize),
        pa.array([None] * len(edges) + [found.tobytes()], pa.binary())], names=["block", "runs", "hashes", "copies"])


def _factor_reference(rows: pa.Table) -> pa.Table:
    """All copies among the runs of one reference block, and those that pass through."""
    runs = np.frombuffer(b"".join(rows.column("runs").to_pylist()), RUN)
    hashes = np.frombuffer(b"".join(rows.column("hashes").to_pylist()), "<u8")
    order = np.lexsort((runs["start"], runs["tie"], runs["doc"]))
    counts = runs["count"].astype(np.int64)
    ends, before = np.cumsum(counts), np.cumsum(counts[order]) - counts[order]
    inside = np.arange(len(hashes)) - np.repeat(before, counts[order])
    whole = hashes[np.repeat((ends - counts)[order], counts[order]) + inside]
    runs = runs[order]
    each = lambda name: np.repeat(runs[name], counts[order])
    _, found = copies(each("doc"), each("tie"), each("start") + inside, whole)
    found = np.concatenate([found, np.frombuffer(b"".join(c for c in rows.column("copies").to_pylist() if c), COPY)])
    return pa.table({name: found[name].astype(kind) for name, kind in
                     (("doc", "i8"), ("tie", "i4"), ("start", "i8"), ("count", "i8"), ("source", "i8"), ("source_start", "i8"))})


def joined_factors(found: list[dict], window: int) -> list[tuple[int, int, int | None, int]]:
    """``(start, length, source doc_id, source start)`` in words, from copies of one document in any order.

    Copies that go on in the same source become one factor; parts of one factor can have been
    found in several reference blocks.
    """
    factors: list[list] = []
    for c in sorted(found, key=lambda c: (c["start"], -c["count"])):
        last = factors[-1] if factors else None
        if last and c["source"] == last[2] and c["start"] == last[0] + last[1] and c["source_start"] == last[3] + last[1]:
            last[1] += c["count"]
        else:
            factors.append([c["start"], c["count"], c["source"], c["source_start"]])
    return [(start, count + window - 1, None if source == NO_ID else source, at) for start, count, source, at in factors]


def remove_repeats(documents: DataFrame, window: int = 20, words_per_block: int = 2_000_000, reference_blocks: int | None = None) -> DataFrame:
    """``doc_id, n_words, n_removed, kept, factors`` for each document.

    A word goes if it lies in ``window`` consecutive words that also start earlier: in a document
    with a smaller ``doc_id``, or before in the same document.  All windows are judged on the
    texts as given.  ``kept`` joins the other words by one space.  ``factors`` lists the copied
    stretches with one earlier place of each.

    ``reference_blocks`` (default: twice ``spark.sql.shuffle.partitions``) should grow with the
    corpus; a task holds one of them.

    A null or empty text has no words.  Rows without ``doc_id`` count as one document that comes
    first.  Texts that share a ``doc_id`` are ordered by a hash of the text; rows that repeat
    entirely are one document and get the same result.  Other columns don't take part.
    """
    spark = documents.sparkSession
    blocks = reference_blocks or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = documents.select("doc_id", "text", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), F.hash("text").alias("tie"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, block, seen, size = WordHashes(), [], set(), 0
        for batch in slices(batches, 256):
            for text, doc, tie in zip(utf8_values(batch.column(0)), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = (text or b"").split()
                if len(words) < window or (doc, tie) in seen:
                    continue
                seen.add((doc, tie))
                block.append((doc, tie, np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))))
                size += len(words)
                if size >= words_per_block:
                    yield _index_block(block, window, blocks)
                    block, seen, size = [], set(), 0
        if block:
            yield _index_block(block, window, blocks)

    copied = (keyed.select("text", "doc", "tie").mapInArrow(index, "block int, runs binary, hashes binary, copies binary")
              .groupBy("block").applyInArrow(_factor_reference, "doc long, tie int, start long, count long, source long, source_start long")
              .groupBy("doc", "tie").agg(F.collect_list(F.struct("start", "count", "source", "source_start")).alias("copies")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            out = []
            for doc_id, text, found in zip(batch.column(0).to_pylist(), utf8_values(batch.column(1)), batch.column(2).to_pylist()):
                words = (text or b"").split()
                factors, keep, end = joined_factors(found or [], window), np.ones(len(words), bool), 0
                for start, length, *_ in factors:
                    keep[max(start, end):start + length] = False
                    end = max(end, start + length)
                kept = words if not factors else compress(words, keep.tolist())
                out.append((doc_id, len(words), len(words) - int(keep.sum()), b" ".join(kept).decode(),
                            [dict(zip(("start", "length", "source_doc_id", "source_start"), f)) for f in factors]))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), (
                pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([
                    (n, pa.int64()) for n in ("start", "length", "source_doc_id", "source_start")]))))],
                names=["doc_id", "n_words", "n_removed", "kept", "factors"])

    return keyed.join(copied, ["doc", "tie"], "left").select("doc_id", "text", "copies").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string, "
                "factors array<struct<start: long, length: long, source_doc_id: long, source_start: long>>")
