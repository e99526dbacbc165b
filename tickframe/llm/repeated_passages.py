"""Removes passages that occurred earlier in the corpus, by sharded suffix arrays.

All occurrences of a string of LENGTH bytes have to meet in one shard. Each
such string is therefore sent where its minimizer, the 16 bytes in it with the
least hash, says; neighbouring strings with one minimizer travel as one
segment. A shard keeps the first of equal segments, sorts the suffixes of those
that share a minimizer, and finds equal strings side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.llm.suffix_array import same_as_before, suffix_array
from tickframe.session import written_table

LENGTH = 100
SEED_BYTES = 16
PORTION = 2_000_000
SHARD_BYTES = 6_000_000
_PLACE = np.uint64((1 << 24) - 1)
_HASH = np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_HEAD = np.dtype([("seed", np.uint64), ("doc", np.int64), ("start", np.int64), ("size", np.int64), ("at", np.int64)])
# A string of LENGTH bytes reaches this far past its minimizer on one side at least.
_SIDE = (LENGTH - SEED_BYTES + 1) // 2


def _columns(head: np.ndarray) -> bytes:
    """The fields of ``head`` one after the other, which compress better than rows."""
    return b"".join(np.ascontiguousarray(head[name]).tobytes() for name in _HEAD.names)


def _heads(data: bytes, n: int) -> np.ndarray:
    head = np.empty(n, _HEAD)
    for k, name in enumerate(_HEAD.names):
        head[name] = np.frombuffer(data, _HEAD[name], n, 8 + 8 * n * k)
    return head


def _segments(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of strings, minimizer and its place for each segment of ``data``, at least LENGTH bytes."""
    h = _HASH[data]
    for k in (1, 2, 4, 8):
        h = h[:-k] * np.uint64(0x9E3779B97F4A7C15 + 2 * k) + (h[k:] ^ (h[k:] >> np.uint64(29)))
    h = ((h ^ (h >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)) & ~_PLACE | np.arange(len(h), dtype=np.uint64)
    width, reach = LENGTH - SEED_BYTES + 1, 1
    while 2 * reach <= width:
        h = np.minimum(h[:-reach], h[reach:])
        reach *= 2
    if reach < width:
        h = np.minimum(h[:len(h) - (width - reach)], h[width - reach:])
    starts = np.concatenate([[0], np.flatnonzero(np.diff(h)) + 1])
    return starts, np.diff(np.append(starts, len(h))), h[starts] >> np.uint64(24), (h[starts] & _PLACE).astype(np.int64)


def _first_only(heads: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Which segments come first among equal ones, and which repeat one; ``heads`` are in corpus order."""
    first: dict[bytes, int] = {}
    origin = np.fromiter((first.setdefault(text, k) for k, text in enumerate(texts)), np.int64, len(texts))
    own = origin == np.arange(len(texts))
    again = (heads["doc"] != heads["doc"][origin]) | (heads["start"] != heads["start"][origin])
    return own, again


def _may_share(head: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Which segments agree with another one around their minimizer, far enough to one side for a common string."""
    found = np.zeros(len(texts), bool)
    for left, right in ((_SIDE, SEED_BYTES), (0, SEED_BYTES + _SIDE)):
        first: dict[bytes, int] = {}
        for k, (text, at) in enumerate(zip(texts, head["at"].tolist())):
            if at >= left and at + right <= len(text):
                other = first.setdefault(text[at - left:at + right], k)
                if other != k:
                    found[other] = found[k] = True
    return found


def _shard_rows(docs: DataFrame, shards: int) -> DataFrame:
    """(shard, packed): segments by shard. Repeats within a portion go along without their text, spread by document."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)

        def packed(heads: list[np.ndarray], texts: list[bytes]) -> pa.RecordBatch:
            head = np.concatenate(heads)
            order = np.lexsort((head["start"], head["doc"]))
            head, texts = head[order], [texts[k] for k in order.tolist()]
            own, again = _first_only(head, texts)
            target = np.where(own, head["seed"] % np.uint64(shards), head["doc"].astype(np.uint64) % np.uint64(shards))
            head["size"][~own] *= -1
            chosen = np.flatnonzero(own | again)
            chosen = chosen[np.argsort(target[chosen], kind="stable")]
            groups = np.split(chosen, np.flatnonzero(np.diff(target[chosen])) + 1)
            blobs = [packer.compress(len(g).to_bytes(8, "little") + _columns(head[g])
                                     + b"".join(texts[k] for k in g.tolist() if own[k])) for g in groups]
            return pa.RecordBatch.from_arrays(
                [pa.array([int(target[g[0]]) for g in groups], pa.int64()), pa.array(blobs, pa.binary())], ["shard", "packed"])

        heads, texts, size = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                for begin in range(0, max(len(data) - LENGTH + 1, 0), PORTION):
                    part = data[begin:begin + PORTION + LENGTH - 1]
                    starts, counts, seeds, places = _segments(np.frombuffer(part, np.uint8))
                    head = np.zeros(len(starts), _HEAD)
                    head["seed"], head["doc"], head["start"], head["size"] = seeds, doc, starts + begin, counts + LENGTH - 1
                    head["at"] = places - starts
                    heads.append(head)
                    texts += [part[a:a + n] for a, n in zip(starts.tolist(), head["size"].tolist())]
                    size += len(part)
                    if size >= PORTION:
                        yield packed(heads, texts)
                        heads, texts, size = [], [], 0
        if heads:
            yield packed(heads, texts)

    return docs.where("doc_id IS NOT NULL").mapInArrow(send, "shard long, packed binary")


def _repeats(rows: pa.Table) -> pa.Table:
    """(doc_id, start, stop) of the bytes in one shard that are covered by strings seen earlier."""
    unpack, heads, texts = zstandard.ZstdDecompressor(), [], []
    for blob in rows.column("packed"):
        data = unpack.decompress(blob.as_py())
        n = int.from_bytes(data[:8], "little")
        head = _heads(data, n)
        ends = 8 + n * _HEAD.itemsize + np.cumsum(np.maximum(head["size"], 0))
        heads.append(head)
        texts += [data[b - a:b] if a > 0 else None for a, b in zip(head["size"].tolist(), ends.tolist())]
    head = np.concatenate(heads)
    known = head[head["size"] < 0]
    found = [(known["doc"], known["start"], known["start"] - known["size"])]
    # Only segments that share their minimizer can have a string in common.
    _, seed = np.unique(head["seed"], return_inverse=True)
    alone = np.bincount(seed, head["size"] > 0) < 2
    chosen = np.flatnonzero((head["size"] > 0) & ~alone[seed])
    chosen = chosen[np.lexsort((head["start"][chosen], head["doc"][chosen]))]
    if len(chosen):
        own, again = _first_only(head[chosen], [texts[k] for k in chosen.tolist()])
        copies = head[chosen[again]]
        found.append((copies["doc"], copies["start"], copies["start"] + copies["size"]))
        chosen = chosen[own]
        chosen = chosen[_may_share(head[chosen], [texts[k] for k in chosen.tolist()])]
    if len(chosen):
        part = head[chosen]
        text = np.frombuffer(b"".join([texts[k] for k in chosen.tolist()]), np.uint8)
        begins = np.cumsum(part["size"]) - part["size"]
        segment = np.repeat(np.arange(len(part)), part["size"])
        order = suffix_array(text)
        order = order[order + LENGTH <= (begins + part["size"])[segment[order]]]
        run = np.flatnonzero(~same_as_before(text, order, LENGTH))
        # Segments lie in corpus order, so the first occurrence is the least place.
        earliest = np.repeat(np.minimum.reduceat(order, run), np.diff(np.append(run, len(order))))
        later = np.sort(order[order != earliest])
        joined = np.concatenate([[True], (np.diff(later) > 1) | (np.diff(segment[later]) > 0)]) if len(later) else np.zeros(0, bool)
        firsts = later[joined]
        lasts = later[np.append(joined[1:], True)] if len(later) else later
        offset = (part["start"] - begins)[segment[firsts]]
        found.append((part["doc"][segment[firsts]], firsts + offset, lasts + offset + LENGTH))
    doc, start, stop = (np.concatenate(column) for column in zip(*found))
    return pa.table({"doc_id": doc, "start": start, "stop": stop})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, ``kept_text`` (the remaining bytes), n_bytes, n_removed and ``spans`` of each document.

    A byte goes when a string of LENGTH bytes over it also starts earlier: in
    a document with a smaller id, or further left in the same one. Texts count
    as UTF-8 bytes, null as none; strings never cross documents. ``spans`` are
    the removed runs (start, stop). Ids are integers; rows with equal id and text are one document.
    A text without an id has no place in that order: it stays whole, and nothing counts as its repeat.
    """
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    repeats = _shard_rows(docs, size // SHARD_BYTES + 1).groupBy("shard").applyInArrow(
        _repeats, "doc_id long, start long, stop long")
    spans = written_table(repeats, "repeats").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("kept_text", T.BinaryType()), T.StructField("n_bytes", T.LongType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())])))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        for batch in batches:
            kept, sizes, runs = [], [], []
            for text, spans_ in zip(batch.column(1), batch.column(2)):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                merged: list[dict] = []
                for span in spans_.as_py() or []:
                    if merged and span["start"] <= merged[-1]["stop"]:
                        merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
                    else:
                        merged.append(span)
                edges = [0, *(edge for span in merged for edge in (span["start"], span["stop"])), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                sizes.append(len(data))
                runs.append(merged)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()),
                pa.array([n - len(k) for n, k in zip(sizes, kept)], pa.int64()), pa.array(runs, kinds),
            ], ["doc_id", "kept_text", "n_bytes", "n_removed", "spans"])

    return docs.join(spans.hint("merge"), "doc_id", "left").mapInArrow(cut, schema)
