"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from ledgerwatch.llm import spelling

ROOTS = ["reading", "Reading", "señores", "information", "informations", "aaaaaaaa", "überall", "abcdefgh"]


def made_texts():
    """Invented words with and without misspellings made for the test."""
    rng = random.Random(6)
    letters, texts = "abcdeéñ", []
    for _ in range(150):
        words = []
        for _ in range(60):
            word = rng.choice(ROOTS) if rng.random() < 0.7 else "".join(rng.choice("ab") for _ in range(rng.randint(6, 9)))
            if rng.random() < 0.2:
                k = rng.randrange(len(word))
                word = word[:k] + rng.choice(["", rng.choice(letters), word[k] + rng.choice(letters)]) + word[k + 1:]
            words.append(word)
        texts.append(rng.choice(" ,-1中").join(words))
    return [None, "", "short words", "z" * 5000 + " " + "z" * 5000 + " " + "z" * 4999 + "y " + "z" * 4999 + "y", *texts]


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


@pytest.mark.parametrize("long_list", [spelling.LONG_LIST, 3])
def test_variants_match_a_comparison_of_all_pairs(spark, long_list):
    texts = made_texts()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    form, expected = {}, []
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        top = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = top if top and counts[top] >= 10 * n else None
        expected.append([word, form[word], word, n, len(others), counts[top] if form[word] else None])
    for row in expected:
        while form[row[2]]:
            row[2] = form[row[2]]
    documents = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    found = spelling.spelling_variants(documents, long_list=long_list).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, expected))
    assert any(r[1] for r in expected)


def test_no_words_and_short_words(spark):
    nothing = spark.createDataFrame([(None,), ("a b",)], "text string")
    assert spelling.spelling_variants(nothing).count() == 0 == spelling.spelling_variants(nothing.limit(0)).count()
    with pytest.raises(ValueError):
        spelling.spelling_variants(nothing, shortest=3)
