"""License labels of texts, from exact phrases and from notices that are mostly quoted.

Notices are found with an exact set-similarity join.  A notice is in a text when some stretch
of the text holds a given share of its distinct words.  Words of notices are ordered by how
few documents hold them.  A stretch that qualifies must hold one of the first words of this
order (prefix filter), enough words of notices (length filter), and enough of them after the
shared one (positional filter).  Only stretches around such rare words are compared.

There are few notices, so they travel with the query plan and no text is moved between
machines.  All work on rows is done by Spark's own functions.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import free_name

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: What stands between words.  Spark splits there several times faster than it extracts words.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Standard wording that comes with works under each license.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "all-rights-reserved": "All rights reserved",
}


def split_words(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _either(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def find_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, percent: int = 80,
                  name: str = "license") -> DataFrame:
    """``documents`` with a struct column ``name``:

    * ``n_words``; ``places``, the positions of words (from 0) where a phrase starts, one for each phrase and place;
    * ``phrase_labels``, and ``labels`` with those of notices of which a stretch holds ``percent`` of the distinct words;
    * ``score``, the largest share of a phrase or such a notice that is held, or 0.

    A stretch is less than twice as long as the longest notice, around one of its rare words.
    Upper and lower case are alike.  A null or empty text has no words and no labels.  Rows that
    repeat get the same result; an empty table stays empty.  Raises an error if there already
    is a column ``name``.
    """
    if free_name(documents.columns, name) != name:
        raise ValueError(f"documents already has a column {name}")
    words = F.coalesce(F.array_remove(F.split(F.lower("text"), GAP), ""), _strings([]))
    quoted = {label: set(split_words(text)) for label, text in notices.items()}
    known = sorted(set().union(*quoted.values()))
    held = documents.select(words.alias("w")).select(F.explode(F.array_intersect(_strings(known), "w")).alias("w"))
    frequency = {r.w: r["count"] for r in held.groupBy("w").count().collect()}  # one row for each word of the notices
    order = sorted(known, key=lambda w: (frequency.get(w, 0), w))
    reach = max((len(split_words(text)) for text in notices.values()), default=1)

    needed = {label: -(-percent * len(own) // 100) for label, own in quoted.items()}
    ranked = {label: [w for w in order if w in own] for label, own in quoted.items()}
    prefixes = {label: own[:len(own) - needed[label] + 1] for label, own in ranked.items()}
    rare = _strings(sorted({w for p in prefixes.values() for w in p}))
    w, at = free_name([*documents.columns, name], "words"), free_name([*documents.columns, name], "stretches")

    def starts(phrase: str) -> Column:
        """Positions where the words of a phrase stand, for texts that hold all of them."""
        parts = phrase.split(" ")
        here = lambda x, i: reduce(lambda a, b: a & b, [F.get(F.col(w), i + k) == p for k, p in enumerate(parts)])
        found = F.array_compact(F.transform(w, lambda x, i: F.when((x == parts[0]) & here(x, i), i)))
        return F.when(reduce(lambda a, b: a & b, [F.array_contains(w, p) for p in parts]), found).otherwise(F.array().cast("array<int>"))

    def share(label: str) -> Column:
        """The largest share of a notice's words in a stretch around one of its rare words, if it is large enough."""
        own, size, least = _strings(ranked[label]), len(ranked[label]), needed[label]

        def overlap(s: Column) -> Column:
            mine, its = F.array_position(own, s["word"]), F.array_position(s["held"], s["word"])
            possible = F.least(mine, its) + F.least(size - mine, F.size(s["held"]) - its)
            return F.when(F.array_contains(_strings(prefixes[label]), s["word"]) & (F.size(s["held"]) >= least) & (possible >= least),
                          F.size(F.array_intersect(own, s["held"]))).otherwise(0)

        best = F.coalesce(F.array_max(F.transform(at, overlap)), F.lit(0))
        return F.when(best >= least, best / float(size)).otherwise(0.0)

    # Each stretch: its rare word, and its words of notices in the common order.
    stretches = F.array_compact(F.transform(w, lambda x, i: F.when(F.array_contains(rare, x), F.struct(
        x.alias("word"), F.array_intersect(_strings(order), F.slice(F.col(w), F.greatest(i - reach + 2, F.lit(1)), 2 * reach - 1)).alias("held")))))
    rows = documents.withColumn(w, words)
    rows = rows.withColumn(at, F.when(F.arrays_overlap(w, rare), stretches).otherwise(F.array().cast("array<struct<word:string,held:array<string>>>")))
    p, s = free_name(rows.columns, "phrase_places"), free_name(rows.columns, "notice_shares")
    rows = rows.withColumn(p, F.array(*map(starts, phrases))).withColumn(s, F.array(*map(share, quoted)).cast("array<double>"))
    by_phrase = F.array_compact(F.array(*[F.when(F.size(F.col(p)[k]) > 0, F.lit(label)) for k, label in enumerate(phrases.values())]))
    by_notice = F.array_compact(F.array(*[F.when(F.col(s)[k] > 0, F.lit(label)) for k, label in enumerate(quoted)]))
    result = F.struct(
        F.size(w).cast("long").alias("n_words"), F.flatten(p).alias("places"), F.array_sort(F.array_distinct(by_phrase)).alias("phrase_labels"),
        F.array_sort(F.array_union(by_phrase, by_notice)).alias("labels"),
        F.when(F.size(by_phrase) > 0, 1.0).otherwise(F.coalesce(F.array_max(s), F.lit(0.0))).alias("score"))
    return rows.withColumn(name, result).select(*[documents[c] for c in documents.columns], name)
