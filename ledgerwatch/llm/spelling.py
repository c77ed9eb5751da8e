"""Grouping spelling variants with a variable-length gram index.

* Texts are cut into words, which are counted over the whole corpus.
* The gram dictionary holds how frequent the grams of all words are.  A word's gram at a
  position grows there until it is rare, so common beginnings make long grams.  Whether it
  grows depends on its own letters alone, so an edit changes only the grams that contain it.
* Each word therefore has a bound on how many of its grams one edit can affect.  Two words
  within one edit share one of their rarest grams, counted up to that bound and one more.
  Only the lists of these grams are merged; the long lists of common grams are not.
* Pairs of one list are verified letter by letter.  A list that stays long is first split by
  what is left of its words without one letter.

The dictionary has a fixed number of cells, chosen by hash, so it is small enough for every task.
Grams that share a cell only look more frequent than they are, which never loses a pair.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.components import stored
from ledgerwatch.llm.hashing import MIX, mixed
from ledgerwatch.llm.tables import slices, utf8_values

#: Letters of words: A-Z, a-z and U+00C0 to U+00FF.  Their code points fit in one byte.
LETTERS = "A-Za-zÀ-ÿ"
#: Each byte of a Latin-1 text: A-Z in lower case, other letters as they are, the rest as a space.
LOWERED = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
#: Different words that a task counts before it passes them on.
WORDS_HELD = 200_000
#: Letters in the shortest and the longest gram; a word's begin and end count as letters.
SHORTEST, LONGEST = 3, 12
#: Cells of the gram dictionary, as a power of two.
CELL_BITS = 20
#: Words whose grams are counted in one task.
WORDS_COUNTED = 1_000_000
#: Words in a list whose pairs are compared directly.
LONG_LIST = 500
#: Rows of lists that a task holds at once, and pairs compared at once.
ROWS_HELD, PAIRS = 50_000, 100_000


def count_words(documents: DataFrame, shortest: int, fewest: int) -> DataFrame:
    """``word, n``: words of at least ``shortest`` letters that occur at least ``fewest`` times in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in counts]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in slices(batches, 256):
            for text in batch.column(0).to_pylist():
                if text:
                    runs = text.encode("latin-1", "replace").translate(LOWERED).split()
                    counts.update([w for w in runs if len(w) >= shortest])
            if len(counts) > WORDS_HELD:
                yield counted()
                counts.clear()
        yield counted()

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(indexes, letters) of the words of each length, with a mark at both ends of each word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        letters = np.frombuffer(b"".join(words[k] for k in own), np.uint8).reshape(-1, length)
        yield own, np.pad(letters, ((0, 0), (1, 1)))


def gram_hashes(letters: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """(length, hash at each position) for grams of each length."""
    found = np.zeros(letters.shape, np.uint64)
    for length in range(1, min(longest, letters.shape[1]) + 1):
        found = found[:, :letters.shape[1] - length + 1] * MIX + letters[:, length - 1:] + np.uint64(1)
        if length >= SHORTEST:
            yield length, mixed(found)


def cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


@dataclass
class GramDictionary:
    """``steps`` has the binary logarithm of each cell's count; grams above ``frequent`` steps grow."""

    steps: np.ndarray
    frequent: int

    def rarest(self, letters: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(word, position, hash) of each word's rarest grams: one more than a single edit can affect."""
        positions = letters.shape[1] - SHORTEST + 1
        lengths, hashes = np.zeros((len(letters), positions), np.int64), np.zeros((len(letters), positions), np.uint64)
        grows = np.ones(hashes.shape, bool)
        for length, found in gram_hashes(letters, longest):
            now = grows[:, :found.shape[1]]
            lengths[:, :found.shape[1]][now], hashes[:, :found.shape[1]][now] = length, found[now]
            now &= self.steps[cell(found)] > self.frequent
        contain = np.zeros((len(letters), positions + longest), np.int64)
        for k in range(longest):
            contain[:, k:k + positions] += lengths > k
        affected = contain[:, 1:letters.shape[1] - 1].max(1)
        rank = self.steps[cell(hashes)].astype(np.uint64) << np.uint64(58) | hashes >> np.uint64(6)
        order = np.argsort(rank, 1, kind="stable")
        taken = np.arange(positions) <= affected[:, None]
        word, at = np.nonzero(taken)[0], order[taken]
        return word, at, hashes[word, at]


def gram_dictionary(words: DataFrame) -> GramDictionary:
    """The frequencies of the grams of all ``words(word)``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            words = by_length([w.encode("latin-1") for w in batch.column(0).to_pylist()])
            cells = [cell(found).ravel() for _, letters in words for _, found in gram_hashes(letters, LONGEST)]
            counts += np.bincount(np.concatenate(cells), minlength=len(counts)) if cells else 0
        yield pa.RecordBatch.from_arrays([pa.array(range(1024), pa.int32()), pa.array([c.tobytes() for c in counts.reshape(1024, -1)])], names=["part", "counts"])

    def add(parts: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(c, np.int64) for c in parts.column("counts").to_pylist())
        return pa.table({"part": parts.column("part")[:1], "counts": pa.array([counts.tobytes()])})

    tasks = 1 + words.count() // WORDS_COUNTED
    parts = words.select("word").coalesce(tasks).mapInArrow(count, "part int, counts binary").groupBy("part").applyInArrow(add, "part int, counts binary")
    totals = np.frombuffer(b"".join(r.counts for r in parts.orderBy("part").collect()), np.int64)
    steps = np.ceil(np.log2(np.maximum(totals, 1))).astype(np.uint8)
    return GramDictionary(steps, int(np.ceil(np.log2(max(64, 2 * totals.mean())))))


def gram_lists(words: DataFrame, dictionary: GramDictionary) -> DataFrame:
    """``list, word, n, own`` for each list in which a word takes part.

    A list belongs to one gram, its position and one word length.  Words of that length are the
    list's ``own``; words with one letter less visit it at both positions the gram can have there.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, letters in by_length([w.encode("latin-1") for w in batch.column(0).to_pylist()]):
                length = letters.shape[1] - 2
                for own in True, False:
                    size = length if own else length + 1
                    word, at, found = dictionary.rarest(letters, max(SHORTEST, min(LONGEST, size - 2)))
                    for shift in (0,) if own else (0, 1):
                        lists = mixed(found + np.uint64(size << 32) + (at + shift).astype(np.uint64))
                        yield pa.RecordBatch.from_arrays([pa.array(lists.view(np.int64)), *(c.take(pa.array(rows[word])) for c in batch.columns),
                                                          pa.array(np.full(len(word), own))], names=["list", "word", "n", "own"])

    return words.select("word", "n").mapInArrow(spread, "list long, word string, n long, own boolean")


def one_letter_less(letters: np.ndarray, marked: bool) -> np.ndarray:
    """A hash of each word without each of its letters; with ``marked``, also of that letter's position."""
    weights = mixed(np.arange(1, letters.shape[1] + 1, dtype=np.uint64))
    values = mixed(letters.astype(np.uint64) + np.uint64(1))
    before, after = np.cumsum(values * weights, 1), np.cumsum((values[:, 1:] * weights[:-1])[:, ::-1], 1)[:, ::-1]
    left = np.pad(before[:, :-1], ((0, 0), (1, 0))) + np.pad(after, ((0, 0), (0, 1)))
    return mixed(left + weights) if marked else mixed(left)


def same_list(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes (into a, into b) of all pairs with equal values, in portions; ``b`` is sorted."""
    first, last = np.searchsorted(b, a, "left"), np.searchsorted(b, a, "right")
    ends = np.cumsum(last - first)
    start = 0
    while start < len(a):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PAIRS, "right")))
        many = (last - first)[start:stop]
        left = np.repeat(np.arange(start, stop), many)
        yield left, np.arange(len(left)) - np.repeat(np.cumsum(many) - many, many) + first[left]
        start = stop


def near_pairs(lists: np.ndarray, own: np.ndarray, visitors: np.ndarray, visited: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """(own, own or visitor, whether it is a visitor): pairs in one list that one edit turns into each other.

    ``own`` and ``visitors`` are the letters of words; ``lists``, sorted, and ``visited`` their lists.
    """
    for a, b in same_list(lists, lists):
        a, b = a[a < b], b[a < b]
        near = (own[a] != own[b]).sum(1) == 1
        yield a[near], b[near], False
    for v, a in same_list(visited, lists):
        same, shifted = own[a, :-1] != visitors[v], own[a, 1:] != visitors[v]
        width = same.shape[1]
        begins = np.where(same.any(1), same.argmax(1), width)
        ends = np.where(shifted.any(1), width - 1 - shifted[:, ::-1].argmax(1), -1)
        yield a[ends < begins], v[ends < begins], True


def merged(lists: np.ndarray, own: np.ndarray, visitors: np.ndarray, visited: np.ndarray, long_list: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """``near_pairs``; in long lists, only words that are equal without one letter are compared."""
    long = np.searchsorted(lists, lists, "right") - np.searchsorted(lists, lists, "left") > long_list
    visits_long = np.isin(visited, lists[long])
    short, brief = np.flatnonzero(~long), np.flatnonzero(~visits_long)
    for a, b, visits in near_pairs(lists[short], own[short], visitors[brief], visited[brief]):
        yield short[a], brief[b] if visits else short[b], visits
    if not long.any():
        return
    words, guests = np.unique(np.flatnonzero(long)), np.flatnonzero(visits_long)
    width = own.shape[1]
    for marked in True, False:  # a letter replaced, or one more
        parts = (one_letter_less(own[words], marked) + lists[words, None]).ravel()
        order = np.argsort(parts)
        of = words[order // width]
        if marked:
            found = near_pairs(parts[order], own[of], visitors[:0], visited[:0])
        else:
            weights = mixed(np.arange(1, width, dtype=np.uint64))
            whole = mixed((mixed(visitors[guests].astype(np.uint64) + np.uint64(1)) * weights).sum(1)) + visited[guests]
            found = (pair for pair in near_pairs(parts[order], own[of], visitors[guests], whole) if pair[2])
        for a, b, visits in found:
            yield of[a], guests[b] if visits else of[b], visits


def near_words(lists: DataFrame, long_list: int) -> DataFrame:
    """``word, near, near_n``: words of one list that one edit turns into each other, in both orders.  Pairs can repeat."""
    schema = "word string, near string, near_n long"

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        words = [w.encode("latin-1") for w in rows.column("word").to_pylist()]
        numbers, is_own = rows.column("list").to_numpy().view(np.uint64), rows.column("own").to_numpy()
        size = np.fromiter(map(len, words), np.int64, len(words)) + ~is_own
        for length in np.unique(size[is_own]):
            own, guests = np.flatnonzero((size == length) & is_own), np.flatnonzero((size == length) & ~is_own)
            own = own[np.argsort(numbers[own], kind="stable")]
            letters = [np.frombuffer(b"".join(words[k] for k in some), np.uint8).reshape(len(some), width) for some, width in ((own, length), (guests, length - 1))]
            for a, b, visits in merged(numbers[own], letters[0], letters[1], numbers[guests], long_list):
                a, b = own[a], guests[b] if visits else own[b]
                left, right = pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a]))
                found = pa.table({"word": rows.column("word").take(left), "near": rows.column("word").take(right), "near_n": rows.column("n").take(right)})
                yield from found.combine_chunks().to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= ROWS_HELD:  # the last list may go on
                table = pa.Table.from_batches(held)
                numbers = table.column("list").to_numpy()
                whole = int(np.flatnonzero(numbers != numbers[-1])[-1]) + 1 if numbers[0] != numbers[-1] else 0
                yield from compare(table.slice(0, whole))
                rest = table.slice(whole)
                held, rows = rest.to_batches(), 0
        if held:
            yield from compare(pa.Table.from_batches(held))

    return lists.repartition("list").sortWithinPartitions("list").mapInArrow(run, schema)


def with_roots(words: DataFrame) -> DataFrame:
    """``words(word, form, ...)`` with ``root``: where forms of forms end.  Each round doubles the steps taken."""
    state = stored(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = state.toDF("root", "next")
        longer = stored(state.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        state = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return words.join(state, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(documents: DataFrame, shortest: int = 7, fewest: int = 2, times: int = 10, long_list: int = LONG_LIST) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of the texts.

    Words are runs of ``LETTERS``, A-Z in lower case, with at least ``shortest`` letters (4 or
    more) and ``fewest`` occurrences ``n`` in all texts.  Words are near if one inserted, deleted
    or replaced letter turns one into the other.  ``form`` is the most frequent near word, of
    equals the first in code-point order, if it occurs at least ``times`` as often; else null.
    ``root`` follows forms to the last; it is the word itself without one.  ``long_list`` changes
    how pairs are found, never which.

    Null and empty texts have no words.  Rows that repeat count each.  An empty table gives no
    rows.  Other columns, ``doc_id`` included, don't take part.
    """
    if shortest < 4:
        raise ValueError("one edit can affect all grams of words with fewer than 4 letters")
    words = stored(count_words(documents, shortest, fewest))
    pairs = near_words(gram_lists(words, gram_dictionary(words)), long_list)
    near = pairs.groupBy("word").agg(F.collect_set(F.struct((-F.col("near_n")).alias("less"), "near")).alias("near")).select(
        "word", F.size("near").cast("long").alias("n_near"), F.array_min("near").alias("top"))
    often = -F.col("top.less") >= times * F.col("n")
    judged = stored(words.join(near, "word", "left").select(
        "word", F.when(often, F.col("top.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, -F.col("top.less")).alias("form_n")))
    return with_roots(judged).select("word", "form", "root", "n", "n_near", "form_n")
