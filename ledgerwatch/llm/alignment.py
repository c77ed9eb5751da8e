"""Alignment of two tokenizers over the same texts.

Both tokenizers cut the bytes of a text into tokens.  Where a token of each ends at the same
byte, a group of tokens ends.  The ends come from dictionaries from end to index; their common
keys, sorted, cut both lists of ids into groups.  Every id of a group is linked with every id of
the other tokenizer there.

Neither tokenizer joins a letter or mark with a space or line break after it.  So a text is cut
there first, and the parts, most of which are repeats in a corpus, are aligned once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.components import stored
from ledgerwatch.llm.tables import slices

#: Text up to the next space or line break that follows something else than white space.
PART = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
#: Parts whose alignment a Python process remembers, and the longest of them.
PARTS_KEPT, LONGEST_KEPT = 500_000, 64
#: Pairs of ids whose document counts every task holds.
PAIRS_HELD = 500_000

_aligners: dict[tuple[str, str], "Aligner"] = {}


def aligner(first: str, second: str) -> "Aligner":
    """The aligner of this Python process for two tokenizer files."""
    if (first, second) not in _aligners:
        _aligners[first, second] = Aligner(first, second)
    return _aligners[first, second]


def byte_letters() -> dict[str, int]:
    """The byte for each letter of a byte-level vocabulary: visible Latin-1 bytes stand for themselves, others follow from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Aligner:
    """Aligns a byte-level BPE file of ``tokenizers`` with a ``sentencepiece`` model that adds a space."""

    def __init__(self, first: str, second: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first, self.second = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        letters, vocabulary = byte_letters(), self.first.get_vocab()
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.first_bytes[number] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        model = self.second
        self.second_bytes = [bytes([int(model.id_to_piece(k)[3:5], 16)]) if model.is_byte(k) else model.id_to_piece(k).replace("▁", " ").encode()
                             for k in range(model.get_piece_size())]
        self.pair_type = np.min_scalar_type(len(self.first_bytes) * len(self.second_bytes)).newbyteorder("<")
        self.first_sizes, self.second_sizes = (np.array([*map(len, known)]) for known in (self.first_bytes, self.second_bytes))
        # Each id written out twice: inside its group, and as the group's last one of its tokenizer.
        self.written = [f"{k}{mark}".encode() for known, end in ((self.first_bytes, "|"), (self.second_bytes, ";"))
                        for k in range(len(known)) for mark in (",", end)]
        self.known: dict[str, int] = {}
        self.groups: list[bytes] = []
        self.pairs: list[bytes] = []
        self.counts = np.zeros((1024, 4), np.int64)

    def learn(self, parts: list[str]) -> None:
        """Aligns new parts, as one text where they keep apart.  A part whose tokens don't give its bytes again gets -1 in its counts."""
        last = [p for p in parts if p[-1].isspace()]  # the end of a text; a tokenizer could join it with the next part
        for some in [[p for p in parts if not p[-1].isspace()], *([p] for p in last)]:
            if some:
                self.align(some)
                self.known.update(zip(some, range(len(self.groups) - len(some), len(self.groups))))

    def keep(self, groups: list[bytes], pairs: list[bytes], counts: np.ndarray) -> None:
        while len(self.groups) + len(groups) > len(self.counts):
            self.counts = np.concatenate([self.counts, np.zeros_like(self.counts)])
        self.counts[len(self.groups):len(self.groups) + len(groups)] = counts
        self.groups += groups
        self.pairs += pairs

    def align(self, parts: list[str]) -> None:
        """Keeps the groups of each part.  The parts are one text here, in which all their ends are common."""
        joined = "".join(parts)
        a = np.array(self.first.encode_batch_fast([joined], add_special_tokens=False)[0].ids)
        b = np.array(self.second.encode("a" + joined)[1:])  # the model adds a space to what begins a text
        text, ends = joined.encode(), np.cumsum([len(p.encode()) for p in parts])
        index = [dict(zip(np.cumsum(sizes[ids]).tolist(), range(1, len(ids) + 1))) for sizes, ids in ((self.first_sizes, a), (self.second_sizes, b))]
        common = sorted(index[0].keys() & index[1].keys())
        if any(b"".join(map(known.__getitem__, ids)) != text for known, ids in ((self.first_bytes, a.tolist()), (self.second_bytes, b.tolist()))) \
                or not set(ends.tolist()).issubset(common):
            if len(parts) == 1:
                return self.keep([b""], [b""], np.full((1, 4), -1))
            half = len(parts) // 2
            self.align(parts[:half])
            return self.align(parts[half:])

        cuts = [np.array([own[end] for end in common]) for own in index]
        begins = [np.concatenate([[0], cut[:-1]]) for cut in cuts]
        sizes = [cut - begin for cut, begin in zip(cuts, begins)]
        links = sizes[0] * sizes[1]
        group = np.repeat(np.arange(len(common)), links)
        number = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
        pairs = (a[begins[0][group] + number // sizes[1][group]] * len(self.second_bytes) + b[begins[1][group] + number % sizes[1][group]]).astype(self.pair_type).tobytes()

        # A group's ids stand behind all ids of earlier groups, those of the first tokenizer ahead.
        order, a, b = np.empty(len(a) + len(b), np.int64), 2 * a, 2 * (b + len(self.first_bytes))
        a[cuts[0] - 1] += 1
        b[cuts[1] - 1] += 1
        order[np.arange(len(a)) + np.repeat(begins[1], sizes[0])] = a
        order[np.arange(len(b)) + np.repeat(cuts[0], sizes[1])] = b
        written = [*map(self.written.__getitem__, order.tolist())]

        last = np.searchsorted(common, ends) + 1
        totals = np.stack([cuts[0][last - 1], cuts[1][last - 1], last, np.cumsum(links)[last - 1]], 1)
        at, width = [0, *(totals[:, 0] + totals[:, 1]).tolist()], self.pair_type.itemsize
        of = [0, *(width * totals[:, 3]).tolist()]
        self.keep([b"".join(written[i:j])[:-1] for i, j in zip(at, at[1:])], [pairs[i:j] for i, j in zip(of, of[1:])], np.diff(totals, axis=0, prepend=0))

    def align_all(self, texts: list[str | None]) -> Iterator[tuple]:
        """(ids, ids, groups, links, groups written out, different pairs, how often each) of each text with a space ahead."""
        parts = [PART.findall(" " + t) if t else [] for t in texts]
        before, full = len(self.groups), len(self.known) >= PARTS_KEPT
        new = list(set().union(*parts).difference(self.known))
        for start in range(0, len(new), 1000):
            self.learn(new[start:start + 1000])
        for own in parts:
            numbers = [self.known[p] for p in own]
            counts = self.counts[numbers]
            if not own or counts[:, 0].min() < 0:
                yield 0, 0, 0, 0, b"", b"", b""
                continue
            pairs, times = np.unique(np.frombuffer(b"".join([self.pairs[k] for k in numbers]), self.pair_type), return_counts=True)
            yield *counts.sum(0).tolist(), b";".join([self.groups[k] for k in numbers]), pairs.tobytes(), times.astype("<u4").tobytes()
        if full:  # the parts met first are mostly the usual ones; new ones serve these texts only
            for part in new:
                del self.known[part]
            del self.groups[before:], self.pairs[before:]
            return
        for part in new:
            if len(part) > LONGEST_KEPT:
                k = self.known.pop(part)
                self.groups[k] = self.pairs[k] = b""


ALIGNED = pa.schema([
    ("doc_id", pa.int64()), ("row", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
    ("groups_sha256", pa.string()), ("groups", pa.string()), ("pairs", pa.binary()), ("times", pa.binary())])


def align_texts(documents: DataFrame, first: str, second: str, with_groups: bool = True) -> DataFrame:
    """The groups of each document under the tokenizers in the files ``first`` and ``second``.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of the first tokenizer, then of the second.  It is
    null unless ``with_groups``; ``groups_sha256`` is its hash.  ``pairs`` holds the different linked
    pairs and ``times`` how often each occurs, for ``link_counts``.

    Null and empty texts have no tokens, and neither have texts that a tokenizer changes.  Rows
    that repeat each give a row.  An empty table gives none.  Other columns don't take part.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, row = aligner(first, second), TaskContext.get().partitionId() << 40
        for batch in slices(batches, 64):
            found = [(*f[:4], hashlib.sha256(f[4]).hexdigest() if f[4] else "", f[4].decode() if with_groups else None, *f[5:])
                     for f in align.align_all(batch.column(1).to_pylist())]
            columns = [batch.column(0).to_pylist(), range(row, row + batch.num_rows), *zip(*found)]
            row += batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ALIGNED)], schema=ALIGNED)

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, pairs binary, times binary")


def pair_counts(aligned: DataFrame, pair_type: np.dtype, second_size: int) -> DataFrame:
    """``pair, n, best``: how many documents link each pair, and whether no other pair of its first id has more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n.astype(np.int64))], names=["pair", "n"])

        for batch in batches:
            held.append(np.frombuffer(b"".join(batch.column(0).to_pylist()), pair_type))
            size += len(held[-1])
            if size > 20_000_000:
                yield counted()
                held, size = [], 0
        if held:
            yield counted()

    counts = stored(aligned.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    own = F.floor(F.col("pair") / second_size)
    most = counts.groupBy(own.alias("id")).agg(F.max("n").alias("most"))  # a row for each id of the first tokenizer
    return stored(counts.join(F.broadcast(most), own == F.col("id")).select("pair", "n", (F.col("n") == F.col("most")).alias("best")))


def link_counts(documents: DataFrame, first: str, second: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for each document.

    A pair's count is the number of documents that link it.  ``count_sum`` adds up the counts of a
    document's links, and ``n_best`` is how many of them have the highest count of their first id.
    Every task holds the counts of the most frequent pairs; the others are joined.  Odd rows are
    treated as in ``align_texts``.
    """
    both = aligner(first, second)
    kind, second_size = both.pair_type, len(both.second_bytes)
    aligned = stored(align_texts(documents, first, second, with_groups=False).drop("groups"))
    counts = pair_counts(aligned, kind, second_size)
    step, least, room = F.floor(F.log2("n") * 8), None, PAIRS_HELD
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row.step
    frequent = F.lit(False) if least is None else step >= least
    held = counts.where(frequent).orderBy("pair").toArrow()
    pairs, n, best = (held.column(c).to_numpy() for c in ("pair", "n", "best"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            sums, rare = [], []
            for own, times in zip(batch.column("pairs").to_pylist(), batch.column("times").to_pylist()):
                own, times = np.frombuffer(own, kind).astype(np.int64), np.frombuffer(times, "<u4").astype(np.int64)
                at = np.minimum(np.searchsorted(pairs, own), max(len(pairs) - 1, 0))
                found = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
                sums.append(((times[found] * best[at[found]]).sum(), (times[found] * n[at[found]]).sum()))
                rare.append([{"pair": p, "times": t} for p, t in zip(own[~found].tolist(), times[~found].tolist())])
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(c, pa.int64()) for c in zip(*sums)), pa.array(
                rare, pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())])))], names=["row", "n_best", "count_sum", "rare"])

    summed = stored(aligned.select("row", "pairs", "times").mapInArrow(add, "row long, n_best long, count_sum long, rare array<struct<pair: long, times: long>>"))
    others = summed.select("row", F.inline("rare")).join(counts.where(~frequent), "pair").select(
        "row", (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    sums = summed.select("row", "n_best", "count_sum").union(others).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
