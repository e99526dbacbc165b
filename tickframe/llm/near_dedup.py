"""Near-duplicate documents by a MinHash LSH forest.

Each document's word shingles give several short signatures, one per tree.
In a tree's sorted order, documents with a long common prefix are neighbours,
and neighbours are candidates. The prefix that counts adapts to the region: a
sparse region takes a shorter one, which finds more. Candidates only say which
documents to compare; links are confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.llm.components import connected_components
from tickframe.session import written_table

TREES, DEPTH = 16, 4
SPARSE_REGION = 30
BLOCK = 1000

_random = np.random.default_rng(11)
_BYTE = _random.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = _random.integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_SCALE = _random.integers(0, 1 << 31, TREES * DEPTH, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _random.integers(0, 1 << 32, TREES * DEPTH, np.uint32)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word; words are split at ASCII white space, and A-Z count as a-z."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]])) if len(data) else data
    if not len(starts):
        return np.zeros(0, np.uint64)
    word = np.cumsum(np.bincount(starts, minlength=len(data))) - 1
    place = np.arange(len(data)) - starts[np.maximum(word, 0)]
    # A word's bytes are told apart by place; far places reuse the steps, scaled by their round.
    weight = _STEP[place & 63] * (2 * (place >> 6) + 1).astype(np.uint64)
    return _mix(np.add.reduceat(_mix(_BYTE[data] * weight) * inside, starts))


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; a shorter text is one run, an empty one has none."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    run = min(words, len(hashes))
    total = np.full(len(hashes) - run + 1, run, np.uint64)
    for k in range(run):
        total = _mix(total * np.uint64(3) + hashes[k:len(hashes) - run + 1 + k])
    return np.unique(total)


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """id, n_shingles, ``content`` (a digest of the set) and ``labels`` (one integer array per tree)."""
    schema = T.StructType([
        T.StructField("id", docs.schema["id"].dataType), T.StructField("n_shingles", T.LongType()),
        T.StructField("content", T.BinaryType()), T.StructField("labels", T.ArrayType(T.IntegerType()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, contents, labels = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py() or "", words)
                sizes.append(len(shingles))
                contents.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                lowest = np.full(TREES * DEPTH, (1 << 32) - 1, np.uint32)
                for start in range(0, len(shingles), 4096):
                    part = (shingles[start:start + 4096] >> np.uint64(32)).astype(np.uint32)
                    mixed = part[None, :] * _SCALE[:, None] + _SHIFT[:, None]
                    mixed ^= mixed >> np.uint32(15)
                    mixed *= np.uint32(0x2C1B3C6D)
                    lowest = np.minimum(lowest, mixed.min(axis=1))
                labels.append(lowest.view(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()),
                 pa.array(labels, pa.list_(pa.int32()))], ["id", "n_shingles", "content", "labels"])

    return docs.mapInArrow(sign, schema)


def _candidate_links(distinct: DataFrame) -> DataFrame:
    """(a, b): each document with the first one of its region, in every tree."""
    trees = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.struct(
        F.xxhash64(t, F.slice("labels", t * DEPTH + 1, DEPTH - 1)).alias("short"),
        F.xxhash64(t, F.slice("labels", t * DEPTH + 1, DEPTH)).alias("long")))
    placed = written_table(distinct.select("id", F.explode(trees).alias("at")).select("id", "at.*"), "forest")
    links = []
    for prefix, counts in (("short", F.col("n").between(2, SPARSE_REGION)), ("long", F.col("n") > 1)):
        regions = placed.groupBy(prefix).agg(F.min("id").alias("first"), F.count("*").alias("n")).where(counts)
        links.append(placed.join(regions, prefix).select(F.col("id").alias("a"), F.col("first").alias("b")))
    return links[0].union(links[1])


def _confirmed_links(docs: DataFrame, candidates: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b) links that join exactly the documents whose full sets are similar enough.

    ``candidates`` has id and component. A component is compared in pairs of
    blocks, so that one with very many documents is spread over many tasks.
    """
    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    places = candidates.join(sizes, "component").select("id", "component", F.explode(pairs).alias("pair"))
    # One narrow table meets the texts once, and by the same join at every size.
    dealt = docs.join(places.select("id", "component", "pair.low", "pair.high").hint("merge"), "id")
    kind = docs.schema["id"].dataType
    schema = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])

    def link(rows: pa.Table) -> pa.Table:
        sets = [shingle_set(text.as_py() or "", words) for text in rows.column("text")]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Only shingles of several documents can be common ones.
        shared = times > 1
        number = np.cumsum(shared) - 1
        owner, token = owner[shared[token]], number[token[shared[token]]]
        order = np.argsort(token, kind="stable")
        owner, token = owner[order], token[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(shared.sum()), 4096):
            low, high = np.searchsorted(token, [start, start + 4096])
            part = np.zeros((len(sets), 4096), np.float32)
            part[owner[low:high], token[low:high] - start] = 1
            common += part @ part.T
        near = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        np.fill_diagonal(near, True)
        first = np.arange(len(sets))
        while True:
            lowest = np.where(near, first[None, :], len(sets)).min(axis=1)
            lowest = lowest[lowest]
            if (lowest == first).all():
                break
            first = lowest
        moved = np.flatnonzero(first != np.arange(len(sets)))
        ids = rows.column("id").combine_chunks()
        return pa.table({"a": ids.take(pa.array(moved)), "b": ids.take(pa.array(first[moved]))})

    return dealt.groupBy("component", "low", "high").applyInArrow(link, schema)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, n_shingles, ``component_id`` and ``kept`` of each document.

    Documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` percent; a component's id is its
    smallest document id, and that document is kept. Null and empty texts are
    linked with nothing. Documents with equal sets are compared once, however many they are.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = written_table(_signatures(docs, words), "signatures")
    distinct = written_table(signed.where("n_shingles > 0").groupBy("content").agg(F.min("id").alias("id")), "distinct-sets")
    candidates = connected_components(_candidate_links(signed.join(distinct, ["id", "content"]).select("id", "labels")))
    confirmed = connected_components(_confirmed_links(docs, written_table(candidates, "candidates"), words, percent))
    components = written_table(
        distinct.join(confirmed, "id", "left").select("content", F.coalesce("component", "id").alias("component_id")),
        "components")
    found = signed.join(components, "content", "left")
    component = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        F.col("id").eqNullSafe(component).alias("kept"))
