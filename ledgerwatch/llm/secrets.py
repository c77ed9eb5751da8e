"""Finding and masking secrets in texts, with a trigram inverted index to skip most searches.

From each rule's pattern follows which trigrams a match must hold, as a Boolean query.  The
index lists for each of these trigrams the texts that hold it.  Lists are intersected and
united as the queries say, and only the candidates left are searched with the pattern.  A
pattern without mandatory trigrams is searched for in every text.

All work on rows is done by Spark's own functions.
"""

from __future__ import annotations

import re._constants as op
import re._parser
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import free_name


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if their ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


BASE_RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]+", 16),
]
#: Formats of keys that public services hand out.
SERVICE_RULES = [
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{24,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
]
RULES = BASE_RULES + SERVICE_RULES
#: More alternatives than this aren't spelled out.
MOST_STRINGS = 64


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What a match of ``pattern`` must hold, in lower case: of every clause, all trigrams of at least one set.

    An empty list says that nothing is mandatory.
    """
    return _clauses(re._parser.parse(pattern))


def _clauses(items) -> list[list[frozenset[str]]]:
    clauses, strings = [], {""}

    def close() -> None:
        nonlocal strings
        sets = {frozenset(s[k:k + 3] for k in range(len(s) - 2)) for s in strings}
        if frozenset() not in sets:
            clauses.append(sorted((s for s in sets if not any(o < s for o in sets)), key=sorted))
        strings = {""}

    for code, value in items:
        spelled = _spelled(code, value)
        if spelled and len(strings) * len(spelled) <= MOST_STRINGS:
            strings = {a + b for a in strings for b in spelled}
            continue
        close()
        if code is op.SUBPATTERN:
            clauses += _clauses(value[3])
        elif code is op.MAX_REPEAT and value[0] > 0:
            clauses += _clauses(value[2])
    close()
    return clauses


def _spelled(code, value) -> set[str] | None:
    """All strings that one part of a pattern can match, in lower case; None if they are too many."""
    if code is op.LITERAL:
        return {chr(value).lower()}
    if code is op.IN and all(c is op.LITERAL for c, _ in value):
        return {chr(v).lower() for _, v in value}
    if code is op.SUBPATTERN:
        return _sequence(value[3])
    if code is op.BRANCH:
        found = [_sequence(v) for v in value[1]]
        return None if None in found else set().union(*found)
    if code is op.MAX_REPEAT and value[1] == 1:
        found = _sequence(value[2])
        return found and found | ({""} if value[0] == 0 else set())
    return None


def _sequence(items) -> set[str] | None:
    found = [_spelled(*item) for item in items]
    if None in found or reduce(lambda n, s: n * len(s), found, 1) > MOST_STRINGS:
        return None
    return {"".join(parts) for parts in product(*found)}


def candidates(documents: DataFrame, rules: list[Rule], texts_per_list: int = 4_096) -> DataFrame:
    """``text_hash, rules``: for texts that may match, a bit for each rule with mandatory trigrams.

    The index is cut into blocks of texts, so no list is longer than a block.  Equal texts
    are listed once.
    """
    queries = {n: q for n, rule in enumerate(rules) if (q := trigram_query(rule.pattern))}
    grams = sorted({g for q in queries.values() for clause in q for s in clause for g in s})
    if not grams:
        return documents.select(F.lit(0).cast("long").alias("text_hash"), F.lit(0).cast("long").alias("rules")).where("false")
    blocks = max(1, -(-documents.count() // texts_per_list))
    texts = documents.select(F.xxhash64("text").alias("text_hash"), F.lower("text").alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(g)), F.lit(g)) for g in grams]))
    lists = (texts.select("text_hash", F.explode(held).alias("gram"))
             .groupBy(F.pmod("text_hash", F.lit(blocks)).alias("block"), "gram").agg(F.collect_set("text_hash").alias("texts")))
    index = lists.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("gram", "texts"))).alias("index"))
    none = F.array().cast("array<bigint>")
    listed = lambda gram: F.coalesce(F.try_element_at("index", F.lit(gram)), none)
    both, either = lambda lists: reduce(F.array_intersect, lists), lambda lists: reduce(F.array_union, lists)
    found = [F.struct(F.lit(1 << n).cast("long").alias("rule"), both([either([both([listed(g) for g in sorted(s)]) for s in clause]) for clause in q]).alias("texts"))
             for n, q in queries.items()]
    return (index.select(F.explode(F.array(*found)).alias("f")).select("f.rule", F.explode("f.texts").alias("text_hash"))
            .groupBy("text_hash").agg(F.bit_or("rule").alias("rules")))


def _matches(text: Column, number: int, rule: Rule) -> Column:
    """Places of one rule in a text, as ``start, rule, end`` in characters."""
    pattern = F.lit(rule.pattern)
    whole, judged = F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(rule.group))
    gaps = F.slice(F.split(text, rule.pattern, -1), 1, F.size(whole))  # what stands before each match
    kind = "struct<start:int,rule:int,end:int>"
    lengths = F.zip_with(F.arrays_zip(whole.alias("w"), judged.alias("j")), gaps, lambda m, g: F.struct(
        F.length(g).alias("gap"), F.length(m["w"]).alias("own"), (F.length(m["j"]) >= rule.least).alias("counts")))
    found = F.aggregate(lengths, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("found")), lambda s, m: F.struct(
        (s["at"] + m["gap"] + m["own"]).alias("at"),
        F.when(m["counts"], F.concat(s["found"], F.array(F.struct((s["at"] + m["gap"]).alias("start"), F.lit(number).alias("rule"), (s["at"] + m["gap"] + m["own"]).alias("end")))))
        .otherwise(s["found"]).alias("found")))
    return found["found"]


def find_secrets(documents: DataFrame, rules: list[Rule] = RULES, name: str = "secrets") -> DataFrame:
    """``documents`` with a column ``name``: places of secrets as ``start, rule, end``, in order.

    ``start`` and ``end`` count characters from 0, the end exclusive; ``rule`` is a position in
    ``rules``.  For each rule, matches are taken from the left and don't overlap.

    A null or empty text has no secrets.  Rows that repeat get the same places; an empty table
    stays empty.  Raises an error if there already is a column ``name``.
    """
    if free_name(documents.columns, name) != name:
        raise ValueError(f"documents already has a column {name}")
    key, mask = free_name(documents.columns, "text_hash"), free_name(documents.columns, "candidate_rules")
    maybe = candidates(documents, rules).toDF(key, mask)
    rows = documents.withColumn(key, F.xxhash64("text")).join(maybe, key, "left")
    none = F.array().cast("array<struct<start:int,rule:int,end:int>>")
    found = []
    for number, rule in enumerate(rules):
        listed = F.coalesce(F.col(mask).bitwiseAND(F.lit(1 << number)), F.lit(0)) != 0 if trigram_query(rule.pattern) else F.col("text").isNotNull()
        if rule.group == 0 and rule.least and rule.pattern.endswith("]+"):  # one look for a long enough match saves the list of short ones
            part = rule.pattern[rule.pattern.rindex("["):-1]
            listed = listed & F.col("text").rlike(f"{part}{{{rule.least - len(rule.pattern) + len(part) + 1},}}")
        found.append(F.when(listed, _matches(F.col("text"), number, rule)).otherwise(none))
    return rows.withColumn(name, F.array_sort(F.concat(*found))).select(*[documents[c] for c in documents.columns], name)


def span_list(places: Column, rules: list[Rule] = RULES) -> Column:
    """Places as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(places, lambda p: F.concat_ws(":", F.element_at(kinds, p["rule"] + 1), p["start"], p["end"])), ",")


def mask_secrets(documents: DataFrame, rules: list[Rule] = RULES, mask: str = "[secret]") -> DataFrame:
    """``documents`` with each secret in ``text`` replaced by ``mask``; overlapping ones become one.

    ``n_chars``, if there is such a column, is the new length.  All rows and columns stay.
    """
    name = free_name(documents.columns, "secrets")
    text = F.col("text")
    state = F.aggregate(F.col(name), F.struct(F.lit(0).alias("at"), F.lit("").alias("done")), lambda s, p: F.struct(
        F.greatest(s["at"], p["end"]).alias("at"),
        F.when(p["start"] >= s["at"], F.concat(s["done"], F.substring(text, s["at"] + 1, p["start"] - s["at"]), F.lit(mask))).otherwise(s["done"]).alias("done")))
    masked = F.when(F.size(name) > 0, F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text)))).otherwise(text)
    changed = find_secrets(documents, rules, name).withColumn("text", masked)
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.when(F.size(name) > 0, F.length("text").cast(documents.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return changed.select(*documents.columns)
