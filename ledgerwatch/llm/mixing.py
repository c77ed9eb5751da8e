"""Mixing sources, languages and topics to target shares of all words.

Iterative proportional fitting finds one factor for each source, language and topic, so that
words weighted by the product of their three factors have the target shares in all three
respects.  Documents are then sampled with probabilities in proportion to these weights.

Topics are found by clustering the words of all documents.  Their counts are saved once; in each
round, tasks add them up by nearest centre, and only these sums are collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.components import saved, stored
from ledgerwatch.llm.tables import free_name, utf8_values

#: Hash groups of words that a document's topic is judged by.
WORD_GROUPS = 128
#: Shares are added up in whole numbers of this fraction, so that sums don't depend on their order.
FRACTION = 2.0 ** -24


class WordGroups(dict):
    """The hash group of each word; emptied when it holds too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = group = xxhash.xxh3_64_intdigest(word) % WORD_GROUPS
        return group


def count_words(text: Column) -> Column:
    """How many words of a text are in each group, as the bytes of ``WORD_GROUPS`` numbers."""
    groups = WordGroups()

    @F.arrow_udf("binary")
    def count(texts: pa.Array) -> pa.Array:
        words = [np.fromiter(map(groups.__getitem__, w), np.int64, len(w)) for w in ((t or b"").split() for t in utf8_values(texts))]
        return pa.array([np.bincount(w, minlength=WORD_GROUPS).astype("<u4").tobytes() for w in words], pa.binary())

    return count(text)


def word_shares(counts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each text, and roots of the shares of its words in each group (length 1, or 0 without words)."""
    each = np.frombuffer(b"".join(counts), "<u4").reshape(-1, WORD_GROUPS)
    words = each.sum(1, dtype=np.int64)
    return words, np.sqrt(each / np.maximum(words, 1)[:, None])


def fit_topics(counted: DataFrame, topics: int = 8, rounds: int = 20, seed: int = 5) -> np.ndarray:
    """Centres of ``topics`` clusters of word shares, from the ``counts`` of all rows; a hash chooses different ones to start from."""
    counts = counted.select("counts")
    hashed = counts.where(F.col("counts") != F.lit(bytes(4 * WORD_GROUPS))).withColumn("h", F.xxhash64(F.lit(seed), "counts"))
    chosen = hashed.select("h").distinct().orderBy("h").limit(topics)
    starts = hashed.join(F.broadcast(chosen), "h").groupBy("h").agg(F.first("counts").alias("counts")).orderBy("h").collect()
    if not starts:
        return np.zeros((1, WORD_GROUPS))
    centres = word_shares([r.counts for r in starts])[1]
    names = [f"g{k}" for k in range(WORD_GROUPS)]

    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(centres.shape, np.int64)
            for batch in batches:
                points = word_shares(batch.column(0).to_pylist())[1]
                own, whole = (points @ centres.T).argmax(1), np.rint(points / FRACTION).astype(np.int64)
                for k in range(len(centres)):
                    sums[k] += whole[own == k].sum(0)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(centres)), pa.int32()), *map(pa.array, sums.T)], names=["topic", *names])

        sums = np.zeros(centres.shape)
        for row in counts.mapInArrow(add_up, ", ".join(["topic int", *(f"{n} long" for n in names)])).groupBy("topic").agg(*map(F.sum, names)).collect():
            sums[row[0]] = row[1:]
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        before, centres = centres, np.where(lengths > 0, sums / np.maximum(lengths, 1), centres)
        if np.array_equal(before, centres):
            break
    return centres


def topic_and_words(counts: Column, centres: np.ndarray) -> Column:
    """A struct of the nearest topic's number (0 without words) and the number of words."""
    @F.arrow_udf("topic int, words long")
    def judge(rows: pa.Array) -> pa.Array:
        words, points = word_shares(rows.to_pylist())
        return pa.StructArray.from_arrays([pa.array((points @ centres.T).argmax(1), pa.int32()), pa.array(words)], names=["topic", "words"])

    return judge.asNondeterministic()(counts)  # else each field would run it again


@dataclass
class Mix:
    """``sources`` and ``languages`` have a factor for each of their values; ``topics`` times ``scale`` completes the probability.

    No product of factors counts for more than ``highest``.  ``shares(kind, name, target, reached)`` tells how close each
    source, language and topic comes to its target; some can't be met if they contradict each other.
    """

    sources: DataFrame
    languages: DataFrame
    topics: np.ndarray
    scale: float
    highest: float
    shares: DataFrame


def numbered(values: np.ndarray, number: Column) -> Column:
    """The value at a position from 0."""
    return F.element_at(F.array(*map(F.lit, values.tolist())), number + 1)


def with_values(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with the other columns of ``table``, null where it lacks the key; a null key is a value like others."""
    own = free_name([*rows.columns, *table.columns], "own_key")
    table = table.withColumnRenamed(key, own)
    return rows.join(table, rows[key].eqNullSafe(table[own]), "left").drop(own)


def tempered(totals: np.ndarray, power: float) -> np.ndarray:
    """Shares in proportion to ``totals ** power``: below 1, small groups gain."""
    raised = np.where(totals > 0, np.maximum(totals, 1e-300) ** power, 0)
    return raised / max(raised.sum(), 1e-300)


def fit_mix(words: DataFrame, n_topics: int, source_power: float = 0.7, language_power: float = 0.7, topic_power: float = 0.7,
            most_times: float = 8.0, taken_whole: float = 0.05, tolerance: float = 1e-3, language_tolerance: float = 0.01, most_sweeps: int = 30) -> Mix:
    """Factors that bring ``words(source, lang, topic, words)`` to target shares.

    Each target share is in proportion to the present share to the given power.  Sources and
    languages are unbounded and stay in Spark; topics are few.  Shares are met to within
    ``tolerance``, and those of languages, which can be small, also to within
    ``language_tolerance`` of themselves.

    No combination's share grows to more than ``most_times`` its present one, so targets that
    contradict each other can't blow up a rare combination at the cost of all others.  They are
    then missed, and sweeps end when they bring nothing more.  Probabilities are as large as they
    can be while cells with at most ``taken_whole`` of the weighted words would need more than 1.
    """
    cells = saved(words.groupBy("source", "lang", "topic").agg(F.sum("words").cast("double").alias("n")).where("n > 0"))
    sources = cells.groupBy("source").agg(F.pow(F.sum("n"), F.lit(source_power)).alias("target"))
    languages = stored(cells.groupBy("lang").agg(F.pow(F.sum("n"), F.lit(language_power)).alias("share")).withColumn("language_factor", F.lit(1.0)))
    all_sources, all_languages = (t.agg(F.sum(c)).first()[0] or 1.0 for t, c in ((sources, "target"), (languages, "share")))
    languages = languages.withColumn("share", F.col("share") / all_languages)
    cells = saved(with_values(cells, sources.withColumn("target", F.col("target") / all_sources), "source"))
    present, topics = np.zeros(n_topics), np.ones(n_topics)
    for row in cells.groupBy("topic").agg(F.sum("n").alias("n")).collect():
        present[row.topic] = row.n
    by_topic, highest = tempered(present, topic_power), most_times / max(present.sum(), 1)

    def fitted() -> DataFrame:
        """Cells with the source factors that bring the sources to their targets under the present other factors."""
        own, rows = F.col("language_factor") * numbered(topics, F.col("topic")), with_values(cells, languages, "lang")
        in_source, factor = Window.partitionBy("source"), F.lit(1.0)  # a row for each language and topic
        for step in range(3):  # what the highest weight holds back goes to the source's other cells
            weight = F.least(F.col("factor") * own, F.lit(highest)) if step else own
            rows = rows.withColumn("factor", factor * F.col("target") / F.sum(F.col("n") * weight).over(in_source))
            factor = F.col("factor")
        return rows.withColumn("weight", F.least(factor * own, F.lit(highest)))

    each, missed = [F.col(f"topic_{k}") for k in range(n_topics)], np.inf
    for _ in range(most_sweeps):
        in_topic = [F.sum(F.when(F.col("topic") == k, F.col("n") * F.col("weight")).otherwise(0.0)).alias(f"topic_{k}") for k in range(n_topics)]
        sums = stored(fitted().groupBy("lang").agg(F.first("share").alias("share"), F.first("language_factor").alias("language_factor"), *in_topic))
        reached = sum(each, F.lit(0.0))
        off, better = F.abs(reached - F.col("share")), F.col("share") / reached
        far, far_of_own, *have = sums.agg(F.max(off), F.max(off / F.col("share")), *[F.sum(f * c) for f in (F.lit(1.0), better) for c in each]).first()
        if far is None:
            break
        before, missed = missed, max(far, np.abs(np.array(have[:n_topics]) - by_topic).max())
        if missed < tolerance and far_of_own < language_tolerance or missed >= tolerance and missed > 0.98 * before:
            break
        languages, have = sums.select("lang", "share", (F.col("language_factor") * better).alias("language_factor")), np.array(have[n_topics:])
        topics = topics * np.where(have > 0, by_topic / np.maximum(have, 1e-300), 1)
    done = saved(fitted())
    steps = done.groupBy(F.floor(F.log2("weight") * 8).alias("step")).agg(F.sum(F.col("n") * F.col("weight")).alias("n")).orderBy(F.desc("step")).collect()
    over, scale = 0.0, 1.0
    for row in steps:  # from the largest weights down
        over += row.n
        scale = 2.0 ** (-(row.step + 1) / 8)
        if over > taken_whole:
            break
    reached, topic = F.sum(F.col("n") * F.col("weight")).alias("reached"), numbered(by_topic, F.col("topic"))
    shares = [done.groupBy(F.lit(kind).alias("kind"), F.col(name).cast("string").alias("name")).agg(F.first(target).alias("target"), reached)
              for kind, name, target in (("source", "source", F.col("target")), ("language", "lang", F.col("share")), ("topic", "topic", topic))]
    return Mix(stored(done.groupBy("source").agg(F.first("factor").alias("factor"))),
               stored(languages.select("lang", F.col("language_factor").alias("factor"))), topics, scale, highest, shares[0].union(shares[1]).union(shares[2]))


def sample_mix(rows: DataFrame, mix: Mix, topic: Column, chance: list[str], seed: int = 3, probability: str = "probability", sampled: str = "sampled") -> DataFrame:
    """``rows`` with columns ``probability`` and ``sampled``; a hash of the ``chance`` columns decides, so reruns agree."""
    by_source, by_language = free_name(rows.columns, "source_factor"), free_name(rows.columns, "language_factor")
    joined = with_values(rows, mix.sources.withColumnRenamed("factor", by_source), "source")
    joined = with_values(joined, mix.languages.withColumnRenamed("factor", by_language), "lang")
    weight = F.col(by_source) * F.col(by_language) * numbered(mix.topics, topic)
    known = F.when(weight.isNotNull(), F.least(F.lit(1.0), F.least(weight, F.lit(mix.highest)) * mix.scale)).otherwise(1.0)
    draw = F.pmod(F.xxhash64(F.lit(seed), *chance), F.lit(1 << 53)) / float(1 << 53)
    return joined.withColumn(probability, known).withColumn(sampled, draw < F.col(probability)).drop(by_source, by_language)


def mix_table(documents: DataFrame, topics: int = 8) -> DataFrame:
    """``doc_id, source, lang, topic, words, probability, sampled`` for each document.

    A null source counts as a source of its own, and so does a null language.  Texts without
    words, null ones included, don't count in any share and have topic 0; their cell's probability
    holds for them too, or 1 if their source or language has no words at all.  Rows that repeat
    are all sampled or none.  An empty table gives no rows.  Other columns don't take part.
    """
    counted = stored(documents.select("doc_id", "source", "lang", F.xxhash64("text").alias("text_hash"), count_words(F.col("text")).alias("counts")))
    centres = fit_topics(counted, topics)
    rows = saved(counted.withColumn("t", topic_and_words(F.col("counts"), centres)).select("doc_id", "source", "lang", "text_hash", "t.*"))
    mix = fit_mix(rows, len(centres))
    return sample_mix(rows, mix, F.col("topic"), ["doc_id", "text_hash"]).drop("text_hash")


def mix_documents(documents: DataFrame, topics: int = 8) -> DataFrame:
    """The sampled documents, with their own columns.  Odd rows are treated as in ``mix_table``."""
    counted = stored(documents.select("source", "lang", count_words(F.col("text")).alias("counts")))
    centres = fit_topics(counted, topics)
    mix = fit_mix(counted.withColumn("t", topic_and_words(F.col("counts"), centres)).select("source", "lang", "t.*"), len(centres))
    name = free_name(documents.columns, "topic_and_words")
    judged = documents.withColumn(name, topic_and_words(count_words(F.col("text")), centres))
    hashed = free_name(judged.columns, "text_hash")
    rows = judged.withColumn(hashed, F.xxhash64("text"))
    names = [free_name(rows.columns, c) for c in ("probability", "sampled")]
    return sample_mix(rows, mix, F.col(f"{name}.topic"), ["doc_id", hashed], probability=names[0], sampled=names[1]).where(names[1]).select(*documents.columns)
