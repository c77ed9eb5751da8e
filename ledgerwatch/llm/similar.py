"""Exact Jaccard join of documents over word shingles, giving one class id for each document.

Two documents link when the share of common shingles reaches a threshold.  Classes are what
links connect, so copies are never expanded into pairs.

* Equal shingle sets become one node, named by a hash of the set.
* Each node is a point: how many of its shingles fall to each of many hash cells.  The sum of
  two points' coordinate minima bounds the overlap of their sets.
* Each node's shingles are also dealt to groups by hash.  Sets that link differ in so few
  shingles that at least one group is equal in both, so only nodes with an equal group are
  compared: first with the smallest of them, then, where the bound rules that out, with all
  through an R-tree over their points.  What the bound allows makes up families.
* The texts of a family meet in pages and are verified there.  Classes that links have joined
  aren't compared again.  Families of many pages compare what is left between pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.components import connected_components, stored
from ledgerwatch.llm.hashing import MIX, WordHashes, mixed
from ledgerwatch.llm.tables import free_name, slices, utf8_values
from ledgerwatch.operators.joins import broadcast_if_small

#: Coordinates of a point in the R-tree.  Points of large sets have a multiple of them.
DIMENSIONS = 64
#: A size class reaches to this many times its smallest size.
CLASS_RATIO = 1.5
#: Points in one page of a group.
PAGE = 4096
#: Shingles of all texts in one page of a family.
PAGE_SHINGLES = 2_000_000
#: Up to this many row hashes are sent to where the texts are, so that texts that aren't looked for stay in place.
FEW_ROWS = 2_000_000


def shingle_hashes(text: bytes | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive words, A-Z in lower case; all words as one, if fewer."""
    words = (text or b"").lower().split()
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if not len(ids):
        return ids
    found = ids[:max(1, len(ids) - width + 1)] * MIX
    for k in range(1, min(width, len(ids))):
        found = mixed(found) + ids[k:len(found) + k]
    return np.unique(mixed(found))


def class_bounds(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """(class number, largest smaller size) of every size class in which a set of ``size`` can have partners.
    A pair belongs to the class of its smaller set."""
    low, number = 1, 0
    while low <= size:
        high = max(low + 1, int(low * CLASS_RATIO))
        if (high - 1) * 100 >= percent * size:
            yield number, high - 1
        low, number = high, number + 1


def group_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of whole groups of shingles, which are ranges of hashes.  Any two sets that link have one in common.

    If the smaller set has ``a`` shingles, linked sets differ in at most ``a * (100 - p) / p``.
    With more groups than that plus the set's empty groups, an equal group isn't empty.
    Sets with too many empty groups also give their smallest hashes: two such sets that link
    share one of these.
    """
    keys, content = [], mixed(found)
    for number, largest in class_bounds(len(found), percent):
        differ = largest * (100 - percent) // percent
        spare = 1 + differ // 20
        groups = differ + 1 + spare
        group = (found >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
        begins = np.flatnonzero(np.diff(group, prepend=np.uint64(groups)))
        keys.append(mixed(np.add.reduceat(content, begins) + mixed(group[begins] + np.uint64(number << 40))))
        if groups - len(begins) > spare:
            keys.append(content[:len(found) - -(-percent * len(found) // 100) + 1] + np.uint64(number))
    return np.concatenate(keys)


def point_of(found: np.ndarray) -> np.ndarray:
    """Counts of shingles in hash cells: two to four in each, but at least ``DIMENSIONS`` cells."""
    cells = max(DIMENSIONS, 1 << max(0, len(found).bit_length() - 2))
    return np.minimum(np.bincount(found >> np.uint64(8) & np.uint64(cells - 1), minlength=cells), 65535).astype("<u2")


def folded(point: np.ndarray, cells: int) -> np.ndarray:
    """The same point with fewer coordinates."""
    return point.reshape(-1, cells).sum(0, dtype=np.int64)


def least_overlap(a, b, percent: int):
    """Common shingles that sets of ``a`` and ``b`` need to link."""
    return -(-percent * (a + b) // (100 + percent))


def may_link(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the summed coordinate minima of two points allow a link."""
    cells = min(len(a), len(b))
    a, b = folded(a, cells), folded(b, cells)
    return np.minimum(a, b).sum() >= least_overlap(a.sum(), b.sum(), percent)


def links(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets of shingle hashes are similar enough."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


class CountTree:
    """A packed R-tree over points of counts.  Each box keeps the largest counts and the smallest size in it."""

    def __init__(self, points: np.ndarray, fanout: int = 16):
        sizes = points.sum(1)
        self.order = np.lexsort((points[:, 1], points[:, 0], sizes))
        self.fanout, self.levels = fanout, [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > fanout:
            tops, least = self.levels[-1]
            begins = np.arange(0, len(tops), fanout)
            self.levels.append((np.maximum.reduceat(tops, begins), np.minimum.reduceat(least, begins)))

    def search(self, point: np.ndarray, percent: int) -> np.ndarray:
        """Indexes of points whose summed coordinate minima allow a link."""
        at, size = np.arange(len(self.levels[-1][0])), point.sum()
        for tops, least in reversed(self.levels):
            at = at[at < len(tops)]
            at = at[np.minimum(tops[at], point).sum(1) >= least_overlap(least[at], size, percent)]
            inside, at = at, (at[:, None] * self.fanout + np.arange(self.fanout)).ravel()
        return self.order[inside]


def joined(page: pa.Table, points: list[np.ndarray], sets: list[np.ndarray], test, percent: int) -> pa.Table:
    """``a, b``: pairs of nodes in ``page(node, class, asked)`` that pass ``test`` and join classes.

    Every asked node is looked up among all.  Classes that a pair has joined aren't compared again.
    """
    node, own, found = page.column("node").to_pylist(), page.column("class").to_numpy().copy(), []
    coarse = np.array([folded(p, DIMENSIONS) for p in points]).reshape(-1, DIMENSIONS)
    tree = CountTree(coarse) if len(coarse) else None
    for k in np.flatnonzero(page.column("asked").to_numpy()):
        near = tree.search(coarse[k], percent)
        near = near[own[near] != own[k]]
        while len(near):
            j, near = near[0], near[1:]
            if test(sets[j], sets[k], percent):
                found.append((node[j], node[k]))
                own[own == own[j]] = own[k]
                near = near[own[near] != own[k]]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _row():
    return F.xxhash64("doc_id", "text").alias("row")


def node_of(found: np.ndarray) -> int | None:
    """The name of a set of shingles."""
    return (xxhash.xxh3_64_intdigest(found.tobytes()) ^ 1 << 63) - (1 << 63) if len(found) else None


def _nodes(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, row, n_shingles, node, point, keys`` for each document; ``row`` is a hash of its id and text.

    Of equal sets in a task, only the first has its point and group keys.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()),
                        ("point", pa.binary()), ("keys", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), {None}
        for batch in slices(batches, 256):
            rows = []
            for text in utf8_values(batch.column(2)):
                found = shingle_hashes(text, width, hashes)
                node = node_of(found)
                new = node not in seen
                if len(seen) > 500_000:
                    seen = {None}
                seen.add(node)
                rows.append((len(found), node, *((point_of(found).tobytes(), group_keys(found, percent).view(np.int64)) if new else (None, None))))
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), batch.column(1), *(
                pa.array(values, field.type) for values, field in zip(zip(*rows), list(schema)[2:]))], schema=schema)

    return documents.select("doc_id", _row(), "text").mapInArrow(
        run, "doc_id long, row long, n_shingles long, node long, point binary, keys array<long>")


def _paged(members: DataFrame, group: str, pages_all, pages_asked) -> DataFrame:
    """Rows of ``members(group, node, class, asked, ...)`` dealt to pages so that each asked node meets all others."""
    page = lambda pages: F.pmod("node", pages).cast("int")
    every = lambda pages: F.explode(F.sequence(F.lit(0), pages - 1))
    held = members.withColumn("p", every(pages_asked)).withColumn("q", page(pages_all)).withColumn("asked", F.col("asked") & (pages_all == 1))
    asked = members.where(F.col("asked") & (pages_all > 1)).withColumn("p", page(pages_asked)).withColumn("q", every(pages_all))
    return held.unionByName(asked).groupBy(group, "p", "q")


def _candidates(keys: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """``a, b``: ties between nodes with an equal group that connect all pairs which the points allow to link."""
    @F.arrow_udf("boolean")
    def possible(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([may_link(np.frombuffer(x, "<u2"), np.frombuffer(y, "<u2"), percent) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.bool_())

    keys = keys.repartition("key")  # once, for the minimum and the join
    firsts = keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first != last").drop("last")
    shared = stored(keys.join(firsts, "key").distinct())
    pairs = shared.where("node != first").select("node", "first").distinct()
    pairs = stored(pairs.join(points, "node").join(points.toDF("first", "other"), "first").select(
        "node", "first", possible("point", "other").alias("near")))
    apart = shared.join(pairs.where("NOT near"), ["node", "first"]).select("key", "node", F.lit(True).alias("asked"))
    counts = apart.groupBy("key").agg(F.count("*").alias("n_asked"))
    members = shared.join(counts, "key").join(apart, ["key", "node"], "left").groupBy("key").agg(F.count("*").alias("n_all"))
    open_keys = counts.join(members, "key").where("n_all > 2")  # of two nodes, the only pair is ruled out
    rows = shared.join(open_keys, "key").join(apart, ["key", "node"], "left").join(points, "node").select(
        "key", "node", "point", "n_all", "n_asked", F.coalesce("asked", F.lit(False)).alias("asked"),
        F.when(F.col("asked"), F.col("node")).otherwise(F.col("first")).alias("class"))

    def search(page: pa.Table) -> pa.Table:
        points = [np.frombuffer(p, "<u2") for p in page.column("point").to_pylist()]
        return joined(page, points, points, may_link, percent)

    pages = lambda n: F.ceil(F.col(n) / PAGE).cast("int")
    more = _paged(rows, "key", pages("n_all"), pages("n_asked")).applyInArrow(search, "a long, b long")
    return pairs.where("near").select(F.col("node").alias("a"), F.col("first").alias("b")).union(more)


def _linked(documents: DataFrame, families: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """``a, b``: links that connect the classes of ``families(node, component)``, verified on the texts."""
    members = families.join(nodes.select("node", "row", "n_shingles"), "node")
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / PAGE_SHINGLES).cast("int").alias("pages"))
    members = stored(members.join(sizes, "component").select(F.col("component").alias("family"), "node", "row", "n_shingles", "pages"))

    def verify(page: pa.Table) -> pa.Table:
        hashes = WordHashes()
        sets = [shingle_hashes(t, width, hashes) for t in utf8_values(page.column("text").combine_chunks())]
        return joined(page, [point_of(s) for s in sets], sets, links, percent)

    def with_texts(rows: DataFrame) -> DataFrame:
        """One text of each node; a row that the table repeats counts once."""
        wanted = broadcast_if_small(rows.select("row").distinct(), FEW_ROWS)
        return documents.select(_row(), "text").join(wanted, "row", "left_semi").join(rows, "row").dropDuplicates(["row"])

    # Each page also has the family's first node, which connects the pages of most families.
    inside = with_texts(members).withColumn("page", F.explode(F.when(F.col("node") == F.col("family"), F.sequence(F.lit(0), F.col("pages") - 1)).otherwise(
        F.array(F.pmod("node", "pages").cast("int"))))).select("family", "page", "node", F.col("node").alias("class"), F.lit(True).alias("asked"), "text")
    found = stored(inside.groupBy("family", "page").applyInArrow(verify, "a long, b long"))
    large = members.where("pages > 1")
    if large.isEmpty():
        return found
    # Nodes outside the largest class of a large family are compared with all of its pages.
    large = large.join(connected_components(found).toDF("node", "class"), "node", "left").withColumn("class", F.coalesce("class", "node"))
    classes = large.groupBy("family", "class").agg(F.sum("n_shingles").alias("n"))
    tops = classes.groupBy("family").agg(F.max(F.struct("n", "class")).alias("top"), F.sum("n").alias("all")).where("top.n < all").select(
        "family", F.col("top.class").alias("top"), F.ceil((F.col("all") - F.col("top.n")) / PAGE_SHINGLES).cast("int").alias("pages_asked"))
    rows = with_texts(large.join(tops, "family")).select("family", "node", "class", "pages", "pages_asked", (F.col("class") != F.col("top")).alias("asked"), "text")
    return found.union(stored(_paged(rows, "family", F.col("pages"), F.col("pages_asked")).applyInArrow(verify, "a long, b long")))


def _classified(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, row, n_shingles, component, least`` for each document.

    ``component`` names what links connect, and ``least`` is its smallest ``doc_id``; both are
    null without words.
    """
    found = stored(_nodes(documents, width, percent))
    nodes = found.where("node IS NOT NULL").groupBy("node").agg(
        F.min("row").alias("row"), F.min("doc_id").alias("least"), F.first("n_shingles").alias("n_shingles"), F.max("point").alias("point"))
    nodes = stored(nodes)
    ties = _candidates(found.select(F.explode("keys").alias("key"), "node"), nodes.select("node", "point"), percent)
    classes = connected_components(_linked(documents, connected_components(ties), nodes, width, percent))
    named = nodes.select("node", "least").join(classes, "node", "left").select(
        "node", "least", F.coalesce("component", "node").alias("component"))
    names = named.groupBy("component").agg(F.min("least").alias("least"))
    return found.select("doc_id", "row", "n_shingles", "node").join(
        named.drop("least").join(names, "component"), "node", "left").drop("node")


def similarity_classes(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each document.

    Two documents link when ``100 * common >= percent * united`` distinct shingles of ``width``
    words.  ``component_id`` is the smallest ``doc_id`` that links reach, the document's own
    included.

    A text with fewer words has them all as its only shingle.  A null or empty text has none,
    links with nothing and keeps its own ``doc_id``.  Rows that repeat each give a row.  A null
    ``doc_id`` names no class unless all in it are null.  Other columns don't take part.
    """
    return _classified(documents, width, percent).select(
        "doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"))


def first_of_each_class(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without near duplicates: of each class, the row with the smallest ``doc_id`` stays.

    Of rows that share that ``doc_id``, the one with the smallest hash stays.  Rows without
    ``doc_id`` stay only if no other in their class has one.  Rows without words are like
    nothing else and stay.  Rows with equal ``doc_id`` and text become one.
    """
    rows = stored(_classified(documents, width, percent))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    stay = rows.where("component IS NOT NULL").groupBy("component").agg(first.alias("f")).select("f.row")
    gone = broadcast_if_small(stored(rows.where("component IS NOT NULL").select("row").distinct().join(stay, "row", "left_anti")), FEW_ROWS)
    name = free_name(documents.columns, "row")
    lost = free_name([*documents.columns, name], "row_gone")
    kept = documents.withColumn(name, F.xxhash64("doc_id", "text")).join(gone.toDF(lost), F.col(name) == F.col(lost), "left_anti")
    if not rows.groupBy("row").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates([name])
    return kept.select(*documents.columns)
