"""Exact and near duplicates and repeated passages, against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tickframe.llm import exact_dedup, near_dedup, repeated_passages
from tickframe.llm.suffix_array import suffix_array
from tickframe.session import scratch_dir

WHITE = re.compile(r"[\x20\x09-\x0D]+")


@pytest.fixture
def index(spark):
    folder = scratch_dir(spark, "test_digests")
    table = folder.rsplit("/", 1)[-1].replace("-", "_")
    yield exact_dedup.open_index(spark, table, folder)
    spark.sql(f"DROP TABLE {table}")


def test_exact_copies_equal_brute_force(spark, documents, index):
    rows = [(r.doc_id, r.text or "") for r in documents.collect()]
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(WHITE.sub("", text), []).append((-len(text), doc_id))
    expected = {doc_id: (min(g)[1], len(g)) for g in groups.values() for _, doc_id in g}
    found = exact_dedup.deduplicate(documents, index).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == expected
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_later_batches_are_judged_by_the_index(spark, index):
    def batch(*rows):
        return {r.doc_id: r.keep_id for r in exact_dedup.deduplicate(
            spark.createDataFrame(rows, "doc_id bigint, text string"), index).collect()}

    first = ((5, "a b"), (6, "ab "), (7, "c"))
    assert batch(*first) == {5: 5, 6: 5, 7: 7}
    assert batch((1, "a\nb\n\n\n"), (8, "d")) == {1: 5, 8: 8}
    assert batch(*first) == {5: 5, 6: 5, 7: 7}
    assert spark.table(index).count() == 3


def test_exact_dedup_of_odd_rows(odd_docs, no_docs, index):
    assert exact_dedup.deduplicate(no_docs, index).count() == 0
    found = exact_dedup.deduplicate(odd_docs, index).collect()
    assert len(found) == odd_docs.count()
    # Null, empty and blank texts are equal; the blank one is the longest.
    assert {r.doc_id for r in found if r.keep_id == 4} == {2, 3, 4}


def shingles(text: str | None, words: int) -> set[tuple]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = [w for w in WHITE.split(lower) if w]
    return {tuple(found[k:k + words]) for k in range(max(len(found) - words, 0) + 1)} if found else set()


def components(sets: dict[int, set], percent: int) -> dict[int, int]:
    """The smallest id that each document reaches over links between similar sets."""
    root = {d: d for d in sets}
    ids = sorted(sets)
    changed = True
    links = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1:]
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_near_copies_equal_brute_force(documents, words, percent):
    sets = {r.doc_id: shingles(r.text, words) for r in documents.collect()}
    found = near_dedup.near_duplicates(documents, words, percent).collect()
    assert {r.doc_id: r.n_shingles for r in found} == {d: len(s) for d, s in sets.items()}
    assert {r.doc_id: r.component_id for r in found} == components(sets, percent)


def test_a_large_group_of_near_copies_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 20)
    draw = random.Random(1)
    base = [f"w{draw.randint(0, 999)}" for _ in range(200)]
    rows = []
    for k in range(150):
        words = list(base)
        for _ in range(draw.randint(0, 6)):
            words[draw.randrange(200)] = f"n{draw.randint(0, 999)}"
        rows.append((k, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    expected = components({k: shingles(t, 5) for k, t in rows}, 80)
    assert {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()} == expected


def test_near_dedup_of_odd_rows(odd_docs, no_docs):
    assert near_dedup.near_duplicates(no_docs).count() == 0
    found = near_dedup.near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert all(r.kept and r.n_shingles == 0 for r in found if r.doc_id in (2, 3, 4))


def test_suffix_array_equals_sorting():
    draw = np.random.default_rng(2)
    for size in (0, 1, 2, 3, 10, 200, 1500):
        for letters in (1, 2, 4, 256):
            text = draw.integers(0, letters, size).astype(np.uint8)
            data = text.tobytes()
            assert suffix_array(text).tolist() == sorted(range(size), key=lambda k: data[k:])


def remaining(docs: list[tuple[int, bytes]]) -> dict[int, tuple[bytes, int]]:
    """Kept bytes and removed runs by comparing every 100-byte string with all earlier ones."""
    seen: set[bytes] = set()
    result = {}
    for doc_id, data in sorted(docs):
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - 99):
            piece = data[k:k + 100]
            if piece in seen:
                gone[k:k + 100] = True
            seen.add(piece)
        kept = bytes(b for b, out in zip(data, gone) if not out)
        result[doc_id] = kept, int((np.diff(gone.astype(int)) == -1).sum())
    return result


def check_repeats(docs) -> None:
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.select("doc_id", "text").collect()]
    found = {r.doc_id: (bytes(r.kept_text), len(r.spans)) for r in repeated_passages.remove_repeats(docs).collect()}
    assert found == remaining(rows)


def test_repeated_passages_equal_brute_force(documents):
    check_repeats(documents)


def test_repeats_at_edges_and_overlaps(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 3000)
    monkeypatch.setattr(repeated_passages, "PORTION", 1000)
    draw = random.Random(4)
    passage = "".join(draw.choice("abcdé ") for _ in range(400))
    rows = [(1, passage), (2, passage[50:149]), (3, passage[50:150]), (4, "x" + passage[:120] + passage[80:300]),
            (5, "z" * 350), (6, "z" * 99), (7, "ab" * 200), (8, passage + passage), (9, None), (10, ""), (11, passage[:200] + "q" + passage[200:])]
    rows += [(20 + k, "".join(draw.choice("ab") for _ in range(50)) + passage[k:k + 130]) for k in range(40)]
    check_repeats(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5))


def test_passages_of_odd_rows(odd_docs, no_docs):
    assert repeated_passages.remove_repeats(no_docs).count() == 0
    found = repeated_passages.remove_repeats(odd_docs).collect()
    assert len(found) == odd_docs.count()
    # A text without an id has no place in the order, so it stays whole.
    assert [r.n_removed for r in found if r.doc_id is None] == [0]
    # In a run of one letter, only the first byte isn't in a string that starts later than another.
    assert [bytes(r.kept_text) for r in found if r.doc_id == 6] == [b"x"]
