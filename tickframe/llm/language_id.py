"""Language identification as mixture inference.

Every language is a distribution over letter trigrams, counted from labelled
documents. A document is a mixture of languages: expectation-maximisation
estimates its proportions from its trigrams' likelihoods. More languages
always fit better, so the set is chosen by likelihood less a penalty for each
language in it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1 << 17
UNDETERMINED = "und"
CHARS_AT_ONCE = 1_000_000
_ROUNDS = 12
_LETTER = np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, trigram bucket) of each trigram with a letter in its middle."""
    # Spaces at both ends, so that the first and the last character are the middle of a trigram too.
    points = np.frombuffer(f" {'  '.join(texts)} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    # Lower case may be longer than the text it comes from, so measure it.
    ends = np.cumsum([len(t.lower()) + 2 for t in texts])
    letter = _LETTER[points]
    points = np.where(letter, points, 32)
    middle = np.flatnonzero(letter)
    mixed = (points[middle - 1] * np.uint32(0x9E3779B1)) ^ (points[middle] * np.uint32(0x85EBCA77))
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE3D) + points[middle + 1] * np.uint32(0x27D4EB2F)
    mixed = (mixed ^ (mixed >> np.uint32(13))) * np.uint32(0x165667B1)
    return np.searchsorted(ends, middle, side="right"), (mixed >> np.uint32(15)).astype(np.int64)


def _portions(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about CHARS_AT_ONCE characters; a longer text is a range of its own."""
    start = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > CHARS_AT_ONCE:
            yield start, k
            start, size = k, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Trigram counts of each language, over all rows that have a text and a language.

    Tasks add up their own rows first. What reaches the driver is bounded by
    the number of languages times BUCKETS.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), object)
            for start, end in _portions(texts):
                owner, bucket = _trigrams(texts[start:end])
                for lang in set(langs[start:end]):
                    own = bucket[(langs[start:end] == lang)[owner]]
                    totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                    totals[lang] += np.bincount(own, minlength=BUCKETS)
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])], ["lang", "bucket", "n"])

    labelled = docs.select(F.col(text_col), F.col(lang_col)).dropna()
    counted = labelled.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    learned: dict[str, np.ndarray] = {}
    for lang, rows in counted.toArrow().to_pandas().groupby("lang"):
        learned[lang] = np.zeros(BUCKETS)
        learned[lang][rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return dict(sorted(learned.items()))


def _mixture(chances: np.ndarray, counts: np.ndarray, owner: np.ndarray, starts: np.ndarray,
             allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions and log-likelihood of each text; languages that are not allowed stay at zero."""
    share = allowed / allowed.sum(1, keepdims=True)
    sizes = np.add.reduceat(counts, starts)[:, None]
    for _ in range(_ROUNDS):
        parts = chances * share[owner]
        parts *= (counts / parts.sum(1))[:, None]
        share = np.add.reduceat(parts, starts) / sizes
    fit = np.add.reduceat(counts * np.log((chances * share[owner]).sum(1)), starts)
    return share, fit


def _infer(texts: list[str], chances: np.ndarray, penalty: float) -> np.ndarray:
    """Language proportions of each text, a row of zeros where it has no letter."""
    shares = np.zeros((len(texts), chances.shape[1]))
    owner, bucket = _trigrams(texts)
    if not len(owner):
        return shares
    keys, counts = np.unique(owner * BUCKETS + bucket, return_counts=True)
    owner, own = np.unique(keys // BUCKETS, return_inverse=True)
    starts, counts = np.searchsorted(own, np.arange(len(owner))), counts.astype(float)
    table = chances[keys % BUCKETS]
    alone = np.add.reduceat(counts[:, None] * np.log(table), starts)
    best, score = np.zeros_like(alone), alone.max(1)
    best[np.arange(len(owner)), alone.argmax(1)] = 1
    cost = penalty * np.log(np.add.reduceat(counts, starts) + 1)
    # No set fits better than all languages together, so most texts are settled here.
    free, bound = _mixture(table, counts, own, starts, np.ones_like(alone))
    for size in range(2, chances.shape[1] + 1):
        open_ = np.flatnonzero(bound - (size - 1) * cost > score)
        if not len(open_):
            break
        rank = np.argsort(np.argsort(-free[open_], axis=1, kind="stable"), axis=1)
        rows = np.isin(own, open_)
        number = np.searchsorted(open_, own[rows])
        share, fit = _mixture(table[rows], counts[rows], number, np.searchsorted(number, np.arange(len(open_))),
                              (rank < size).astype(float))
        better = fit - (size - 1) * cost[open_] > score[open_]
        best[open_[better]] = share[better]
        score[open_[better]] = (fit - (size - 1) * cost[open_])[better]
    shares[owner] = best
    return shares


def identify(docs: DataFrame, learned: dict[str, np.ndarray], penalty: float = 3.0,
             text_col: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``lang_pred``, ``score`` and ``languages`` (those in the text, with their shares, largest first).

    The columns in ``keep`` are passed through before them.
    ``score`` is the share of the predicted language, the largest one; ties
    go to the first code. A null text or one without a letter is ``und`` with
    score 0, as is every text when nothing was learned.
    """
    names = list(learned)
    if names:
        smooth = np.column_stack(list(learned.values())) + 0.5
        chances = (smooth / smooth.sum(0)).astype(np.float32)

    results = ["lang_pred", "score", "languages"]
    schema = T.StructType([
        *[docs.schema[name] for name in keep], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
        T.StructField("languages", T.ArrayType(T.StructType([
            T.StructField("lang", T.StringType()), T.StructField("share", T.DoubleType())])))])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(len(keep)).to_pylist()]
            found: list[list[dict]] = []
            for start, end in _portions(texts):
                shares = _infer(texts[start:end], chances, penalty) if names else np.zeros((end - start, 0))
                found += [sorted(({"lang": names[k], "share": min(float(row[k]), 1.0)} for k in np.flatnonzero(row)),
                                 key=lambda part: -part["share"]) for row in shares]
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:-1],
                pa.array([f[0]["lang"] if f else UNDETERMINED for f in found], pa.string()),
                pa.array([f[0]["share"] if f else 0.0 for f in found], pa.float64()),
                pa.array(found, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))),
            ], [*keep, *results])

    return docs.select(*keep, F.col(text_col).alias("_text")).mapInArrow(predict, schema)
