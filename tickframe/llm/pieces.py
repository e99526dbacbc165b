"""SentencePiece encoding and decoding by a shared-prefix forward pass.

A text is cut into marked words (spaces become marks that lead the next
word), and no piece reaches across a cut. The distinct words of a portion of
text are sorted, which lays them out as a trie in depth-first order, and one
forward table is kept on the path: a word reuses the entries of the prefix it
shares with the word before.

For pieces made by merging, every prefix of a word ends in exactly one piece
that its encoding can end in. The table keeps that piece for each prefix, and
a piece may follow another when merging the two alone leaves them apart. The
ids are then the model's own, which the highest summed score doesn't give.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

MARK = "▁"
WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
CHARS_AT_ONCE = 2_000_000
WORDS_KEPT = 400_000
_END = ""


class PieceCoder:
    """Encodes and decodes with the pieces of a serialized SentencePiece model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        self.names = [source.id_to_piece(k) for k in range(source.get_piece_size())]
        self.rank: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.trie: dict = {}
        self.byte_ids = [source.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes_of = [name.replace(MARK, " ").encode() for name in self.names]
        for byte, k in enumerate(self.byte_ids):
            self.bytes_of[k] = bytes([byte])
        for k, name in enumerate(self.names):
            if source.is_control(k) or source.is_unknown(k) or source.is_byte(k) or source.is_unused(k):
                continue
            if MARK in name.lstrip(MARK):
                raise ValueError(f"piece {name!r} reaches across words")
            self.rank[name], self.ids[name] = source.get_score(k), k
            node = self.trie
            for char in name:
                node = node.setdefault(char, {})
            node[_END] = k
        self.follows: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}

    def _merged(self, text: str) -> list[str]:
        """Merge neighbours, best score first and leftmost among equals, until none fit."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [(-self.rank[both], k) for k, both in enumerate(map(str.__add__, parts, parts[1:])) if both in self.rank]
            if not pairs:
                break
            k = min(pairs)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _may_follow(self, before: int, piece: int) -> bool:
        """Whether ``piece`` can stand after ``before``; negative: a word's start or a character without a piece."""
        found = self.follows.get((before, piece))
        if found is None:
            parts = [self.names[k] for k in (before, piece) if k >= 0]
            found = self.follows[before, piece] = self._merged("".join(parts)) == parts
        return found

    def learn(self, words: set[str]) -> None:
        """Encode ``words`` in sorted order into ``known``."""
        trie, may_follow = self.trie, self._may_follow
        last, start, alive = [-1], [0], [[]]  # by prefix length: last piece, where it starts, pieces still open
        previous = ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:], start[shared + 1:], alive[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                char, still, found = word[end - 1], [], None
                for begin, node in (*alive[end - 1], (end - 1, trie)):
                    node = node.get(char)
                    if node is None:
                        continue
                    still.append((begin, node))
                    piece = node.get(_END)
                    if found is None and piece is not None and may_follow(last[begin], piece):
                        found = begin, piece
                begin, piece = found or (end - 1, -1)
                last.append(piece)
                start.append(begin)
                alive.append(still)
            ids: list[int] = []
            end = len(word)
            while end:
                if last[end] >= 0:
                    ids.append(last[end])
                else:
                    ids.extend(self.byte_ids[b] for b in reversed(word[end - 1].encode("utf-8", "replace")))
                end = start[end]
            self.known[word] = np.array(ids[::-1], np.int32).tobytes()
            previous = word

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; none for an empty one."""
        cut = [WORDS.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        distinct = set().union(*cut)
        if len(self.known) + len(distinct) > WORDS_KEPT:
            self.known.clear()
        self.learn(distinct - self.known.keys())
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in cut]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``ids`` (the pieces of the whole text), ``n_pieces`` and ``round_trip``.

    ``round_trip`` says whether decoding the ids gives the text back. It does
    unless the text itself contains the mark character, which the model reads as
    a space. A null or empty text has no pieces. The model is read on the
    driver and sent along, so executors need no file.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("ids", T.ArrayType(T.IntegerType())),
        T.StructField("n_pieces", T.LongType()), T.StructField("round_trip", T.BooleanType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(model)
        for batch in batches:
            names, texts = batch.column(0), [text or "" for text in batch.column(1).to_pylist()]
            start = size = 0
            for k, text in enumerate([*texts, None]):
                if text is not None and size + len(text) <= CHARS_AT_ONCE or start == k:
                    size += len(text or "")
                    continue
                part = texts[start:k]
                ids = coder.encode(part)
                lengths = np.array([len(x) for x in ids])
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    names.slice(start, k - start),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                    pa.array(lengths, pa.int64()),
                    pa.array([coder.decode(x) == text for x, text in zip(ids, part)]),
                ], [id_col, "ids", "n_pieces", "round_trip"])
                start, size = k, len(text or "")

    return docs.select(id_col, text_col).mapInArrow(encode, schema)
