"""Exact copies against plain grouping, on small rows with odd ones among them."""

import hashlib
from collections import defaultdict

import pytest

from helpers import broadcasts_up_to

from ledgerwatch.llm import copies, similar


@pytest.fixture(scope="module")
def rows():
    same = "the same text " * 300
    texts = [None, "", " ", "a", "A", "a ", *[same] * 40, same + "x", "é", "é", *[f"text {n % 7}" for n in range(60)], "y" * 500_000]
    return [*enumerate(texts), (None, "a"), (None, "only without id"), (3, "a"), (3, "other")]


def plain(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    top = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return sorted(((doc_id, top[t or ""], len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for doc_id, t in rows), key=str), groups


@pytest.mark.parametrize("room", [copies.TABLE_BYTES, 6000])
def test_groups_match_plain_grouping_at_any_table_size(spark, rows, room):
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, first int").repartition(5)
    found = copies.exact_copies(documents, table_bytes=room, bucket_bytes=4 * room).collect()
    expected, groups = plain(rows)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == expected
    kept = [r for r in found if r.kept]
    assert len(kept) == len(groups) == len({r.text_sha256 for r in kept}) and all(r.doc_id == r.keep_id for r in kept)


def test_documents_without_copies_keep_their_columns(spark, rows):
    documents = spark.createDataFrame([(*r, "v") for r in rows], "doc_id long, text string, text_sha256 string")
    left = copies.without_copies(documents)
    assert left.columns == documents.columns
    texts = [r.text or "" for r in left.collect()]
    assert len(texts) == len(set(texts)) == len({t or "" for _, t in rows})
    assert copies.exact_copies(documents.where("doc_id < 0")).count() == 0


def test_table_compares_complete_texts():
    table = copies.TextTable()
    texts = [b"%d" % n for n in range(5000)]
    assert [table.add(7, t) for t in texts[:50]] == [*range(50)]  # all with one hash
    assert [table.add(n, t) for n, t in enumerate(texts[50:])] == [*range(50, 5000)]
    assert [table.find(7, t) for t in texts[:50]] == [*range(50)] and table.find(7, b"absent") == -1


def test_dropping_a_few_near_copies_moves_no_texts(spark):
    texts = [" ".join(f"w{n}-{k}" for k in range(40)) for n in range(30)]
    documents = spark.createDataFrame([*enumerate(texts), (90, texts[4] + " end"), (91, texts[7])], "doc_id long, text string")
    with broadcasts_up_to(spark, "-1"):
        kept = similar.first_of_each_class(documents)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in kept.collect()) == list(range(30))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
