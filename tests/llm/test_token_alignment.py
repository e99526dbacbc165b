"""Token alignment against whole texts encoded at once and compared byte by byte."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from tickframe.llm import queries, token_alignment

# Made-up texts: white space of all kinds, characters of several bytes, strings of special tokens, and the mark itself.
ODD_TEXTS = [
    None, "", " ", "   ", "\n", "x", "x ", " x  ", "a\n b\n\n  c \t d", "東京 \U0001F30A\U0001F30A é é x  y", "▁a", "q ▁ r", "▁▁",
    "<0x41> <s> <|endoftext|> </s>", "x" * 3000, "\x00 a\x01 b", "\x85 c", "a\x1c  d", "a​  d", "̀ ́", "﻿  a",
    " 　 z", "12 345  ,,, \'s \"it\'s  we\'ll", "tab\t\tx  \t y", "word " * 2000,
]


def model_files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, queries.BYTE_LEVEL_TOKENIZER), os.path.join(folder, queries.PIECE_MODEL)


def aligned_whole(texts: list[str | None]) -> list[tuple[list, list, list]]:
    """The groups of each text, with its linked pairs, from the tokens of the whole text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    byte_file, piece_file = model_files()
    first, second = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
    first.encode_special_tokens = True
    letters = token_alignment.byte_alphabet()
    assert ByteLevel().decode(["".join(c for c, b in letters.items() if b in (72, 105))]) in ("Hi", "iH")

    def piece_bytes(k: int) -> bytes:
        name = second.id_to_piece(k)
        return bytes([int(name[3:5], 16)]) if second.is_byte(k) else name.replace("▁", " ").encode()

    found = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in first.id_to_token(k)) for k in a]
        b_bytes = [piece_bytes(k) for k in b]
        groups, i, j = [], 0, 0
        if text and b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            a_at = b_at = 0
            start_a = start_b = 0
            while i < len(a):
                a_at += len(a_bytes[i])
                i += 1
                while b_at < a_at:
                    b_at += len(b_bytes[j])
                    j += 1
                if a_at == b_at:
                    groups.append((a[start_a:i], b[start_b:j]))
                    start_a, start_b = i, j
        found.append(groups)
    return found


def check(rows: list, texts: list[str | None]) -> None:
    groups = aligned_whole(texts)
    times = Counter((a[-1], b[-1]) for text in groups for a, b in text)
    best = Counter()
    for (_, b), n in times.items():
        best[b] = max(best[b], n)
    for row, text in zip(rows, groups, strict=True):
        counts = [times[a[-1], b[-1]] for a, b in text]
        assert (row["n_a"], row["n_b"]) == (sum(len(a) for a, _ in text), sum(len(b) for _, b in text))
        assert row["n_groups"] == row["n_links"] == len(text)
        assert row["count_sum"] == sum(counts)
        assert row["n_best"] == sum(n == best[b[-1]] for n, (_, b) in zip(counts, text))
        joined = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in text)
        assert row["groups_sha256"] == (hashlib.sha256(joined.encode()).hexdigest() if text else "")


def test_documents_align_as_whole_texts_do(spark, small_dir, documents):
    rows = queries.aligned_tokens(spark, small_dir).orderBy("doc_id").collect()
    texts = [row["text"] for row in documents.orderBy("doc_id").collect()]
    check(rows, texts)


def test_odd_texts(spark, tmp_path):
    table = spark.createDataFrame(list(enumerate(ODD_TEXTS * 2)), "doc_id bigint, text string")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    check(queries.aligned_tokens(spark, str(tmp_path)).orderBy("doc_id").collect(), ODD_TEXTS * 2)


def test_clashing_names_and_no_rows(spark, odd_docs, no_docs):
    assert token_alignment.align_texts(odd_docs, *model_files()).count() == odd_docs.count()
    assert token_alignment.align_texts(no_docs, *model_files()).count() == 0


@pytest.mark.parametrize("spans, decoded, ends", [
    ([(0, 3), (3, 6)], [3, 3], [3, 6]),
    ([(0, 5), (2, 5), (2, 5), (5, 6)], [3, 1, 1, 1], [3, 4, 5, 6]),  # three tokens share a character
    ([(0, 0), (0, 0), (0, 3), (3, 4)], [1, 1, 1, 1], [1, 2, 3, 4]),  # bytes without a span of their own
])
def test_ends_inside_characters(spans, decoded, ends):
    import numpy as np

    assert token_alignment.token_ends(np.array(spans), np.array(decoded)).tolist() == ends


def test_remembered_tokens_take_four_bytes():
    byte_level, pieces = (open(name, "rb").read() for name in model_files())
    found = token_alignment.Aligner(byte_level.decode(), pieces).align([" one", " two"])
    joined = token_alignment.Alignment.joined([found, found])
    assert {x.itemsize for x in (joined.a, joined.b, joined.a_last, joined.b_last)} == {4}
