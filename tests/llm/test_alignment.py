"""Token alignment against a plain version over whole texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from ledgerwatch.llm import alignment

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def made_texts():
    """Invented texts of words, marks, rare letters and all kinds of white space."""
    rng = random.Random(8)
    bits = [" ", "  ", "\n", "\t", "\r\n", ");\r", " ", "　", "a", "the", " The", "'s", "...", "=" * 20, "é", "é", "中文", "😀", "\u0000", "▁",
            "<|endoftext|>", "<s>", "reading", "1234"]
    return [None, "", " ", "\n", *["".join(rng.choice(bits) for _ in range(rng.randint(1, 25))) for _ in range(300)], "x" * 3000, "word " * 2000]


def plain_groups(text):
    align = alignment.aligner(*FILES)
    if not text:
        return []
    ids = align.first.encode(" " + text, add_special_tokens=False).ids, align.second.encode(text)
    tokens = [[known[k] for k in own] for known, own in zip((align.first_bytes, align.second_bytes), ids)]
    if any(b"".join(t) != (" " + text).encode() for t in tokens):
        return []
    groups, open_, at = [], ([], []), [0, 0]
    rest = [list(zip(own, map(len, t))) for own, t in zip(ids, tokens)]
    while rest[0] or rest[1]:
        side = 0 if at[0] <= at[1] and rest[0] else 1
        number, size = rest[side].pop(0)
        open_[side].append(number)
        at[side] += size
        if at[0] == at[1]:
            groups.append(open_)
            open_ = ([], [])
    return groups


@pytest.mark.parametrize("held", [alignment.PAIRS_HELD, 20])
def test_links_match_a_plain_version(spark, monkeypatch, held):
    monkeypatch.setattr(alignment, "PAIRS_HELD", held)
    rows = [*enumerate(made_texts()), (None, "a the"), (7, "a the")]
    groups = [plain_groups(t) for _, t in rows]
    links = [Counter((a, b) for own, other in g for a in own for b in other) for g in groups]
    count = Counter(pair for own in links for pair in own)
    top = defaultdict(int)
    for (a, _), n in count.items():
        top[a] = max(top[a], n)
    written = [";".join("|".join(",".join(map(str, ids)) for ids in g) for g in own) for own in groups]
    expected = [(doc_id, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), own.total(),
                 sum(n for pair, n in own.items() if count[pair] == top[pair[0]]), sum(n * count[pair] for pair, n in own.items()),
                 hashlib.sha256(w.encode()).hexdigest() if w else "") for (doc_id, _), g, own, w in zip(rows, groups, links, written)]
    documents = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, row int").repartition(3)
    found = alignment.link_counts(documents, *FILES)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    if held > 20:
        assert sorted(r.groups for r in alignment.align_texts(documents, *FILES).collect()) == sorted(written)
        assert alignment.link_counts(documents.where("doc_id < 0"), *FILES).count() == 0
