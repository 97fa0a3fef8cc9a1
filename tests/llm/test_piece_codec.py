"""Ids equal those of the SentencePiece library, whole and in chunks, and decode to the text."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from wordspace.llm.piece_codec import MODEL_FILE, TEXTS, PieceModel, decode_documents, encode_batch, encode_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def texts():
    rng = random.Random(2)
    letters = ["a", "e", "t", "th", "in", "er", " ", "  ", "\n", "é", "漢", "1", "00", ".", "▁", "x", "ing", "　", "😀"]
    made = ["".join(rng.choices(letters, k=rng.randrange(1, 200))) for _ in range(150)]
    return [*made, "a" * 300, " " * 75, "thethethe" * 40, "Hello  world", " lead", "trail ", "\t\r\n"]


@pytest.mark.parametrize("chunk", [1 << 17, 50, 7])
def test_equals_library(table, chunk):
    library = sentencepiece.SentencePieceProcessor(model_file=FILE)
    rows = list(enumerate(texts()))
    encoded = encode_documents(table(rows, "doc_id long, text string"), FILE, chunk)
    found = {r.doc_id: r for r in decode_documents(encoded, FILE).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        assert list(found[i].ids) == library.encode(text), text
        assert found[i].text == text.replace("▁", " ")


def test_odd_rows(table):
    rows = [(None, "a b", 1), (1, None, 2), (2, "", 3), (2, "", 3), (3, "x" * 40, 4)]
    found = encode_documents(table(rows, "doc_id long, text string, ids int"), FILE, 20).collect()
    assert sorted((r.doc_id or 0, len(r.ids) > 0) for r in found) == [(0, True), (1, False), (2, False), (2, False), (3, True)]
    assert encode_documents(table([], "doc_id long, text string"), FILE).count() == 0


def test_large_batches_are_encoded_in_parts():
    """The ids of a whole batch never lie in memory as lists."""
    with open(FILE, "rb") as file:
        model = PieceModel(file.read())
    rows = [f"text {i}" for i in range(2 * TEXTS + 5)]
    parts = list(encode_batch(model, pa.record_batch([pa.array(range(len(rows))), pa.array(rows)], ["doc_id", "text"])))
    assert [part.num_rows for part in parts] == [TEXTS, TEXTS, 5]
    assert [i for part in parts for i in part["doc_id"].to_pylist()] == list(range(len(rows)))
    assert [ids for part in parts for ids in part["ids"].to_pylist()] == model.library.encode(rows)
