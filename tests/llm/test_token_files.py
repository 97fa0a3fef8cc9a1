"""Token files give back the ids that the tokenizers library gives for whole texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from wordspace.llm import token_files
from wordspace.llm.token_files import VOCABULARY_FILE, read_token_files, stored_documents, write_token_files
from wordspace.session import new_work_dir

FILE = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def expected(rows):
    library, start, out = Tokenizer.from_file(FILE), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        out.append((doc_id, start, len(ids), ids))
        start += len(ids)
    return out


@pytest.mark.parametrize("block", [1 << 16, 64])
def test_round_trip(spark, table, monkeypatch, block):
    monkeypatch.setattr(token_files, "BLOCK", block)
    rng = random.Random(8)
    bits = ["Hello", "it's", "DON'T", "x''s", "a<|startoftext|>b", "ÀÿŸ×ª", " ", "\n", "  ", "\t", "é", "É", "é", "<|endoftext|>", "漢字", "12", "...", "\x1c", " ", "ΟΔΟΣ", "😀", "İ"]
    rows = [(i * 3, "".join(rng.choices(bits, k=rng.randrange(60)))) for i in range(90)] + [(1, None), (2, ""), (None, "no id"), (7, "x " * 500)]
    folder = new_work_dir(spark, "tokens")
    write_token_files(table([(*r, 1) for r in rows], "doc_id long, text string, start int"), folder, FILE)
    found = [(r.doc_id, r.start, r.n_tokens, list(r.ids)) for r in read_token_files(spark, folder).collect()]
    assert sorted(found, key=lambda r: r[1]) == expected(rows)


def test_empty_table_and_repeated_rows(spark, table):
    folder = new_work_dir(spark, "tokens")
    write_token_files(table([], "doc_id long, text string"), folder, FILE)
    assert read_token_files(spark, folder).count() == 0
    folder = new_work_dir(spark, "tokens")
    write_token_files(table([(1, "a b")] * 3, "doc_id long, text string"), folder, FILE)
    assert sorted(r.start for r in read_token_files(spark, folder).collect()) == [0, 3, 6]


def test_blocks_are_unpacked_once(spark, table):
    """Reading takes one pass through Python, which also gives the checksums."""
    folder = new_work_dir(spark, "tokens")
    write_token_files(table([(1, "a b"), (2, None)], "doc_id long, text string"), folder, FILE)
    found = read_token_files(spark, folder)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in found.collect())


def test_table(spark, sf):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf}/documents.parquet").collect()]
    found = sorted(map(tuple, stored_documents(spark, sf).collect()))
    assert found == [(d, s, n, zlib.crc32(np.array(ids, "<u4").tobytes())) for d, s, n, ids in expected(rows)]
