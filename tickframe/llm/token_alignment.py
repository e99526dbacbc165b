"""Aligning the tokens of two tokenizers: where both end a token, and which tokens end together.

A text is cut into words that neither tokenizer's tokens reach across, so each
distinct word is encoded once per portion of text. The spans both tokenizers
report are coarse cuts: several tokens inside one character share its span or
have an empty one. Their decoded bytes place those ends.

A link is a token of each tokenizer ending at the same byte. One of the two
then ends the other's bytes, so the linked pairs of ids number at most the
summed length of both vocabularies, whatever the corpus. Their counts fit in
every task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tickframe.session import written_table

MARK = "▁"
WORDS_KEPT = 250_000
WORDS_ALIGNED = 10_000
CHARS_KEPT = 30_000_000
CHARS_AT_ONCE = 1_000_000
WORDS_AT_ONCE = 200
# A word starts at a space after a character that no tokenizer counts as white space; a last space stands with its word.
_SOLID = "[^\\s\\x00-\\x20\\x7f-\\xa0᠎ -⁯　﻿]"
_SOLID_CHAR = re.compile(_SOLID)
WORDS = re.compile(f" (?:[^ ]+|(?<!{_SOLID}) | \\Z)*")
ROWS_AT_ONCE = 500
MARKS = ",|;"
COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one past 255."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def token_ends(spans: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """The byte at which each token ends, from byte spans that don't divide a character.

    A token that shares its span with the next one, or has an empty span, ends
    inside a character: its own bytes lead there from the last end before it.
    """
    begin, end = spans.T
    inside = begin == end
    inside[:-1] |= begin[1:] < end[:-1]
    so_far = np.cumsum(n_bytes)
    cut = np.maximum.accumulate(np.where(inside, -1, np.arange(len(end))))
    return np.where(cut < 0, so_far, so_far + (end - so_far)[cut])


class Aligner:
    """Aligns words by a byte-level tokenizer (JSON) and a SentencePiece model (bytes)."""

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        # One thread per task, as Spark already runs a task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        byte_of = byte_alphabet()
        self.a_bytes = {k: bytes(byte_of[c] for c in name) for name, k in self.a.get_vocab(False).items()
                        if all(c in byte_of for c in name)}
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = []
        for k in range(self.b.get_piece_size()):
            name = self.b.id_to_piece(k)
            if MARK in name.lstrip(MARK):
                raise ValueError(f"piece {name!r} reaches across words")
            self.b_bytes.append(bytes([int(name[1:-1], 16)]) if self.b.is_byte(k) else name.replace(MARK, " ").encode())
        self.a_sizes = np.zeros(max(self.a_bytes) + 1, np.int64)
        self.a_sizes[list(self.a_bytes)] = [len(x) for x in self.a_bytes.values()]
        self.b_sizes = np.array([len(x) for x in self.b_bytes])

    def align(self, words: list[str], at_once: int = WORDS_AT_ONCE) -> Alignment:
        """Align ``words``, each of which starts with a space.

        Runs of words are encoded as one text, since no token crosses from one
        to the next. Words of a run that isn't given back are aligned alone.
        """
        runs, start = [], 0
        for k, word in enumerate(words, 1):
            # White space at a word's end would join that of the next.
            if k - start == at_once or k == len(words) or not _SOLID_CHAR.match(word[-1]):
                runs.append(slice(start, k))
                start = k
        texts = ["".join(words[run]) for run in runs]
        a_found = self.a.encode_batch(texts, add_special_tokens=False)
        b_found = self.b.encode([text[1:] for text in texts], return_type="proto", num_threads=1)
        a, n_a = _flat([found.ids for found in a_found])
        b_tokens = _table(((x.id, x.begin, x.end) for found in b_found for x in found.pieces), 3)
        b, n_b = b_tokens[:, 0], np.array([len(found.pieces) for found in b_found], np.int64)

        raw = [text.encode() for text in texts]
        a_parts, b_parts = (iter(map(known.__getitem__, ids.tolist()))
                            for known, ids in ((self.a_bytes, a), (self.b_bytes, b)))
        whole = np.array([b"".join(islice(a_parts, i)) == text and b"".join(islice(b_parts, j)) == text
                          for text, i, j in zip(raw, n_a.tolist(), n_b.tolist())], bool)
        if not whole.all() and at_once > 1:
            return Alignment.joined([self.align(words[run], at_once if kept else 1) for run, kept in _spans(runs, whole)])
        if not whole.all():
            found = self.align([word for word, kept in zip(words, whole) if kept], 1)
            counts = np.zeros((3, len(words)), np.int64)
            counts[:, whole] = found.n_a, found.n_b, found.n_links
            return Alignment(whole, *counts, found.a, found.b, found.a_last, found.b_last)

        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        byte_at = np.concatenate([[0], np.cumsum(1 + (code_points > 0x7F) + (code_points > 0x7FF) + (code_points > 0xFFFF))])
        first_char = _starts(np.array([len(text) for text in texts], np.int64))
        spans = _table(chain.from_iterable(found.offsets for found in a_found), 2)
        spans = byte_at[spans + np.repeat(first_char, n_a)[:, None]]
        a_ends = token_ends(spans, self.a_sizes[a])
        # The pieces' spans don't count the space that leads a text.
        b_ends = token_ends(b_tokens[:, 1:] + np.repeat(byte_at[first_char] + 1, n_b)[:, None], self.b_sizes[b])
        _, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        word_ends = byte_at[np.cumsum([len(word) for word in words], dtype=np.int64)]
        counts = [np.diff(np.searchsorted(ends, word_ends, "right"), prepend=0) for ends in (a_ends, b_ends, a_ends[a_last])]
        return Alignment(np.ones(len(words), bool), *counts, *(x.astype(np.int32) for x in (a, b, a_last, b_last)))


@dataclass
class Alignment:
    """Words' tokens of both kinds, one word after the other, and where both end together.

    ``whole`` says which words both tokenizers give back; the others have no
    tokens. ``a_last`` and ``b_last`` number the tokens that end together.
    Tokens are kept in 32 bits, as a task remembers those of very many words.
    """

    whole: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_links: np.ndarray
    a: np.ndarray
    b: np.ndarray
    a_last: np.ndarray
    b_last: np.ndarray

    @staticmethod
    def joined(parts: list[Alignment]) -> Alignment:
        """The alignments of several lists of words as one."""
        a_before, b_before = (_starts(np.array([len(ids) for ids in kind])).astype(np.int32)
                              for kind in zip(*((x.a, x.b) for x in parts)))
        return Alignment(
            *(np.concatenate([getattr(x, name) for x in parts]) for name in ("whole", "n_a", "n_b", "n_links", "a", "b")),
            np.concatenate([x.a_last + k for x, k in zip(parts, a_before)]),
            np.concatenate([x.b_last + k for x, k in zip(parts, b_before)]))


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists in a row, and how many each list has."""
    return np.fromiter(chain.from_iterable(lists), np.int64), np.array([len(x) for x in lists], np.int64)


def _table(rows: Iterable[tuple[int, ...]], width: int) -> np.ndarray:
    return np.fromiter(chain.from_iterable(rows), np.int64).reshape(-1, width)


def _starts(sizes: np.ndarray) -> np.ndarray:
    """Where runs of the given sizes start."""
    return np.cumsum(sizes) - sizes


def _spans(runs: list[slice], whole: np.ndarray) -> Iterator[tuple[slice, bool]]:
    """Neighbouring runs that are all whole, or all not, as one run each."""
    for kept, group in groupby(range(len(runs)), whole.__getitem__):
        numbers = list(group)
        yield slice(runs[numbers[0]].start, runs[numbers[-1]].stop), bool(kept)


def _members(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all members of runs that start and reach as given."""
    return np.repeat(starts - _starts(sizes), sizes) + np.arange(sizes.sum())


class _Words:
    """The aligned words of one task, all forgotten when they outgrow their bound."""

    def __init__(self, aligner: Aligner):
        self.aligner = aligner
        self.forget()

    def forget(self) -> None:
        self.row: dict[str, int] = {}
        self.chars = 0
        self.known = self.aligner.align([])

    def rows(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words of all texts as row numbers in ``known``, and how many each text has."""
        cut = [WORDS.findall(" " + text) if text else [] for text in texts]
        distinct = set().union(*cut)
        if len(self.row) + len(distinct) > WORDS_KEPT or self.chars > CHARS_KEPT:
            self.forget()
        new = sorted(distinct - self.row.keys())
        if new:
            # In parts, as the tokenizers' own results take much more room than what is kept.
            parts = [self.aligner.align(new[start:start + WORDS_ALIGNED]) for start in range(0, len(new), WORDS_ALIGNED)]
            self.known = Alignment.joined([self.known, *parts])
            self.row.update(zip(new, range(len(self.row), len(self.row) + len(new))))
            self.chars += sum(map(len, new))
        n_words = np.array([len(words) for words in cut], np.int64)
        return np.fromiter(map(self.row.__getitem__, chain.from_iterable(cut)), np.int64, n_words.sum()), n_words

    def aligned(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """All texts' ids of both kinds, the last of each group marked, and how many each text has."""
        rows, n_words = self.rows(texts)
        known, text_of = self.known, np.repeat(np.arange(len(texts)), n_words)
        broken = np.bincount(text_of[~known.whole[rows]], minlength=len(texts)) > 0
        rows, text_of = rows[~broken[text_of]], text_of[~broken[text_of]]
        found = []
        for ids, n, last in ((known.a, known.n_a, known.a_last), (known.b, known.n_b, known.b_last)):
            marked = ids.copy()
            marked[last] = ~ids[last]
            found.append((marked[_members(_starts(n)[rows], n[rows])], np.bincount(text_of, n[rows], len(texts)).astype(np.int64)))
        return found


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums over consecutive runs of values of the given sizes."""
    so_far, ends = np.concatenate([[0], np.cumsum(values)]), np.cumsum(sizes)
    return so_far[ends] - so_far[ends - sizes]


def _int_lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values, pa.int32()))


def _lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists, and the lists' sizes."""
    return column.flatten().to_numpy().astype(np.int64), np.diff(column.offsets.to_numpy()).astype(np.int64)


def _linked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The last ids of every group as one number: the tokens that end together."""
    return ~a[a < 0] << 32 | ~b[b < 0]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Batches cut so that a portion's texts stay near ``CHARS_AT_ONCE``, each with its texts."""
    for batch in batches:
        texts, start, size = [], 0, 0
        for k in range(batch.num_rows):
            text = batch.column(1)[k].as_py() or ""
            if texts and size + len(text) > CHARS_AT_ONCE:
                yield batch.slice(start, len(texts)), texts
                texts, start, size = [], k, 0
            texts.append(text)
            size += len(text)
        if texts:
            yield batch.slice(start, len(texts)), texts


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and, for every document, the ids of both tokenizers cut into groups: ``a`` and ``b``.

    The byte-level tokenizer encodes a space and the text; the SentencePiece
    model puts that space there itself. A group reaches from one byte where
    both end a token to the next. The last id k of a group is stored as -k - 1,
    in ``a`` as in ``b``. Both are empty if the text is null, empty, or one
    that either tokenizer can't give back. Both files are read on the driver
    and sent along.
    """
    with open(byte_level_file, encoding="utf-8") as file:
        byte_level = file.read()
    with open(piece_file, "rb") as file:
        pieces = file.read()
    names = ["a", "b"]
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType)]
                          + [T.StructField(name, T.ArrayType(T.IntegerType())) for name in names])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words(Aligner(byte_level, pieces))
        for batch, texts in _portions(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), *(_int_lists(*found) for found in words.aligned(texts))],
                                             [id_col, *names])

    return docs.select(id_col, text_col).mapInArrow(align, schema)


def align_texts(docs: DataFrame, byte_level_file: str, piece_file: str,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``groups`` and the counts of tokens, groups and links of every document.

    ``groups`` reads ``a1,a2|b1;a3|b2``: the ids of both tokenizers between the
    bytes where both end a token. ``n_best`` counts the links whose pair of ids
    is the commonest of its second id in all of ``docs``, and ``count_sum``
    adds up how often each link's pair is linked there. A text without tokens (see
    ``align_tokens``) has empty ``groups`` and zeros. Every row is aligned by
    itself, repeated and null ids included.
    """
    tokens = written_table(align_tokens(docs, byte_level_file, piece_file, id_col, text_col), "aligned-tokens")

    def group_ends(ids: str) -> Column:
        return F.transform(F.filter(ids, lambda k: k < 0), lambda k: -1 - k)

    linked = tokens.select(F.inline(F.arrays_zip(group_ends("a").alias("a"), group_ends("b").alias("b"))))
    # At most one row per ending that the two vocabularies have in common.
    known = linked.groupBy("a", "b").agg(F.count("*").alias("n")).withColumn(
        "best", F.col("n") == F.max("n").over(Window.partitionBy("b"))).toPandas()
    known["pair"] = known["a"].to_numpy(np.int64) << 32 | known["b"].to_numpy(np.int64)
    known = known.sort_values("pair")
    codes, times, is_best = (known[name].to_numpy(np.int64) for name in ("pair", "n", "best"))
    schema = T.StructType([tokens.schema[id_col], T.StructField("groups", T.StringType())]
                          + [T.StructField(name, T.LongType()) for name in COUNTS])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every id as text, followed by each of the marks that can stand after it.
        written = [f"{k}{mark}" for k in range(1 << 16) for mark in MARKS]
        for batch in _slices(batches):
            (a, n_a), (b, n_b) = _lists(batch["a"]), _lists(batch["b"])
            a_ends, b_ends, n_groups = np.flatnonzero(a < 0), np.flatnonzero(b < 0), _sums(a < 0, n_a)
            a_sizes, b_sizes = np.diff(a_ends, prepend=-1), np.diff(b_ends, prepend=-1)
            at = np.searchsorted(codes, _linked(a, b))
            # Where each id stands when groups are written one after the other.
            a_at = np.arange(len(a)) + np.repeat(_starts(b_sizes), a_sizes)
            b_at = np.arange(len(b)) + np.repeat(np.cumsum(a_sizes), b_sizes)
            marked = np.zeros(len(a) + len(b), np.int64)
            marked[a_at] = np.where(a < 0, ~a * len(MARKS) + MARKS.index("|"), a * len(MARKS))
            marked[b_at] = np.where(b < 0, ~b * len(MARKS) + MARKS.index(";"), b * len(MARKS))
            while len(written) <= marked.max(initial=0):
                written.extend([f"{len(written) // len(MARKS)}{mark}" for mark in MARKS])
            parts = iter(map(written.__getitem__, marked.tolist()))
            groups = ["".join(islice(parts, n))[:-1] for n in (n_a + n_b).tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(groups, pa.string()), *(pa.array(column) for column in (
                    n_a, n_b, n_groups, n_groups, _sums(is_best[at], n_groups), _sums(times[at], n_groups)))],
                [id_col, "groups", *COUNTS])

    return tokens.mapInArrow(describe, schema)
