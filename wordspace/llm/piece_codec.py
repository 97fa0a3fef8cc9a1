"""SentencePiece encoding and decoding by a parallel max-plus scan.

A text's pieces are the best path through all places where pieces match. A
step from one piece to the next weighs 0 if the tokenizer would leave the two
apart and minus infinity if it would merge them differently, so exactly one
path is possible: the tokenizer's own result.

A giant text is cut into chunks that are worked on in parallel. A chunk
yields its transfer matrix: from which pieces over its left edge which pieces
over its right edge can be reached. Matrices combine associatively; the
combined ones fix the piece at every edge, and then each chunk finds its own
part of the path. No piece reaches over the start of a run of spaces, so a
chunk that ends there has one state only, and chunks between two such places
go to the library, as do all texts that fit into one chunk.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordspace.session import cut_lineage
from wordspace.sources.tables import read_table

#: Characters of a text that are encoded in one go; longer texts are cut.
CHUNK = 1 << 15
#: Texts that are given to the library together.
TEXTS = 256
SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
START = (0, "")


class PieceModel:
    """The pieces of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, serialized: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        ids = range(self.library.get_piece_size())
        plain = [i for i in ids if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) or self.library.is_unused(i))]
        self.ids = {self.library.id_to_piece(i): i for i in plain}
        self.score = {self.library.id_to_piece(i): self.library.get_score(i) for i in plain}
        self.longest = max(map(len, self.ids))
        self.first_byte = self.library.piece_to_id("<0x00>")
        self.apart: dict[tuple[str, str], bool] = {}
        self.splits_at_spaces = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.bytes_of = [self.library.id_to_piece(i).encode() for i in ids]
        for i in ids:
            if self.library.is_byte(i):
                self.bytes_of[i] = bytes([i - self.first_byte])
            elif self.library.is_control(i):
                self.bytes_of[i] = b""

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether the tokenizer splits the two pieces' joint text just between them."""
        if (found := self.apart.get((left, right))) is None:
            parts = list(left + right)
            while True:
                scores = [(self.score.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
                best, place = max(scores, default=(-np.inf, 0))
                if best == -np.inf:
                    break
                parts[-place : 2 - place] = ["".join(parts[-place : 2 - place])]
            found = self.apart[left, right] = parts == [left, right]
        return found

    def follows(self, before: str, piece: str) -> bool:
        return not before or self.stay_apart(before, piece)

    def pieces_at(self, text: str, start: int) -> Iterator[str]:
        """All pieces that match at a place; an unknown character is a piece of its own."""
        yield text[start]
        for end in range(start + 2, min(len(text), start + self.longest) + 1):
            if text[start:end] in self.ids:
                yield text[start:end]

    def to_ids(self, pieces: list[str]) -> list[int]:
        """Ids of pieces; characters without one as their UTF-8 bytes."""
        return [i for p in pieces for i in ([self.ids[p]] if p in self.ids else [self.first_byte + b for b in p.encode()])]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space that encoding puts before it."""
        text = b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:]

    def edge(self, text: str, at: int) -> list[tuple[int, str]]:
        """Every piece that can lie over or end at a place, as (characters beyond it, piece)."""
        return [(start + len(p) - at, p) for start in range(max(0, at - self.longest), at) for p in self.pieces_at(text, start) if start + len(p) >= at]

    def walk(self, text: str, begin: int, end: int, entries: list[tuple[int, str]]) -> list[dict[str, dict]]:
        """For each place from `begin`, the pieces that can end there, and for
        each the piece before it by entry. Only pieces that start before `end` count."""
        reached: list[dict[str, dict]] = [{} for _ in range(end - begin + self.longest + 1)]
        for number, (beyond, piece) in enumerate(entries):
            reached[beyond].setdefault(piece, {})[number] = None
        for start in range(begin, end):
            for piece in self.pieces_at(text, start) if reached[start - begin] else ():
                for before, ways in reached[start - begin].items():
                    if self.follows(before, piece):
                        reached[start - begin + len(piece)].setdefault(piece, {}).update(dict.fromkeys(ways, before))
        return reached


def cut_text(model: PieceModel, text: str, size: int) -> Iterator[dict]:
    """Cut a normalised text into chunks, with what surrounds them, if possible where words start."""
    begin, free = 0, True
    while begin < len(text):
        end, next_free = min(begin + size, len(text)), True
        if end < len(text):
            at = end
            while at > begin and model.splits_at_spaces and not (text[at] == SPACE != text[at - 1]):
                at -= 1
            next_free = at > begin and model.splits_at_spaces
            end = at if next_free else end
        low = max(0, begin - model.longest)
        yield {"text": text[low : end + model.longest], "begin": begin - low, "end": end - low, "free_begin": free, "free_end": next_free}
        begin, free = end, next_free


def is_simple(chunk: dict) -> bool:
    """Whether a chunk starts with a word and ends before one, so that no piece crosses its edges."""
    return chunk["free_begin"] and chunk["free_end"] and chunk["end"] - chunk["begin"] > 1


def transfer(model: PieceModel, chunk: dict) -> dict[tuple, set]:
    """For each state at a chunk's left edge, the states at its right edge that it can lead to."""
    if is_simple(chunk):
        return {START: {START}}
    text, begin, end = chunk["text"], chunk["begin"], chunk["end"]
    entries = [START] if chunk["free_begin"] else model.edge(text, begin)
    matrix: dict[tuple, set] = {}
    for beyond, pieces in enumerate(model.walk(text, begin, end, entries)[end - begin :]):
        for piece, ways in pieces.items():
            for number in ways if not (chunk["free_end"] and beyond) else ():
                matrix.setdefault(entries[number], set()).add(START if chunk["free_end"] else (beyond, piece))
    return matrix


def combine(left: dict[tuple, set], right: dict[tuple, set]) -> dict[tuple, set]:
    """The transfer matrix of two neighbouring stretches of text; associative."""
    joined = {a: set().union(*(right.get(b, ()) for b in between)) for a, between in left.items()}
    return {a: after for a, after in joined.items() if after}


def edge_states(matrices: list[dict[tuple, set]]) -> list[tuple]:
    """The state at every edge of a text, from the start to the end, given its chunks' matrices.

    A stretch is halved until single chunks are left, so each edge is fixed by
    the combined matrices on its two sides.
    """
    def between(low: int, high: int, first: tuple, last: tuple) -> list[tuple]:
        if high - low == 1:
            return [last]
        middle = (low + high) // 2
        left, right = reduce(combine, matrices[low:middle]), reduce(combine, matrices[middle:high])
        state = next(s for s in sorted(left[first]) if last in right.get(s, ()))
        return between(low, middle, first, state) + between(middle, high, state, last)

    return [START, *between(0, len(matrices), START, START)]


def backtrace(model: PieceModel, chunk: dict, first: tuple, last: tuple) -> list[int]:
    """Ids of the pieces that start in a chunk, given the states at both its edges."""
    text, begin, end = chunk["text"], chunk["begin"], chunk["end"]
    if is_simple(chunk):
        return model.library.encode(text[begin + 1 : end])  # the library puts a space before it
    reached = model.walk(text, begin, end, [first])
    place, pieces = end - begin + last[0], []
    piece = next(iter(reached[place])) if last == START else last[1]
    while (place, piece) != first:
        pieces.append(piece)
        before = reached[place][piece][0]
        place, piece = place - len(piece), before
    return model.to_ids(pieces[::-1])


def encode_batch(model: PieceModel, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Ids of the texts of a batch, for a few texts at once: the library's lists take ten times the room of the ids."""
    for low in range(0, batch.num_rows, TEXTS):
        part = batch.slice(low, TEXTS)
        ids = [np.array(x, np.int32) for x in model.library.encode(part["text"].to_pylist(), num_threads=1)]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        values = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
        yield pa.RecordBatch.from_arrays([part["doc_id"], values], ["doc_id", "ids"])


def encode_documents(documents: DataFrame, model_file: str, chunk: int = CHUNK) -> DataFrame:
    """The ids of every text, as the SentencePiece library gives them.

    `model_file` is the path of a byte-pair model with byte fallback, read by
    the driver. Takes doc_id and text, ignores other columns, and returns
    doc_id and ids (array of int). Null and empty texts have no ids; repeated
    rows and rows without id stay. Texts of more than `chunk` characters are
    encoded in parallel chunks.
    """
    spark = documents.sparkSession
    with open(model_file, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()

    def whole(batches):
        model = PieceModel(shared.value)
        for batch in batches:
            yield from encode_batch(model, batch)

    def cut(batches):
        model = PieceModel(shared.value)
        for batch in batches:
            for row in batch.itertuples():
                text = model.library.normalize(row.text)
                yield pd.DataFrame([{"row": row.row, "part": part} | piece for part, piece in enumerate(cut_text(model, text, chunk))])

    def matrices(batches):
        model = PieceModel(shared.value)
        for batch in batches:
            found = [json.dumps([(a, sorted(after)) for a, after in transfer(model, c).items()]) for c in batch.to_dict("records")]
            yield pd.DataFrame({"row": batch["row"], "part": batch["part"], "matrix": found})

    def states(chunks: pd.DataFrame) -> pd.DataFrame:
        chunks = chunks.sort_values("part")
        edges = edge_states([{tuple(a): set(map(tuple, after)) for a, after in json.loads(m)} for m in chunks["matrix"]])
        return pd.DataFrame({"row": chunks["row"], "part": chunks["part"], "first_at": [e[0] for e in edges[:-1]], "first_piece": [e[1] for e in edges[:-1]],
                             "last_at": [e[0] for e in edges[1:]], "last_piece": [e[1] for e in edges[1:]]})

    def ids_of(batches):
        model = PieceModel(shared.value)
        for batch in batches:
            yield pd.DataFrame({"row": batch["row"], "part": batch["part"], "ids": [
                backtrace(model, c, (c["first_at"], c["first_piece"]), (c["last_at"], c["last_piece"])) for c in batch.to_dict("records")]})

    short = texts.where(F.length("text") <= chunk).mapInArrow(whole, f"doc_id {kind}, ids array<int>")
    giants = cut_lineage(texts.where(F.length("text") > chunk).withColumn("row", F.monotonically_increasing_id()))
    chunks = cut_lineage(giants.select("row", "text").mapInPandas(cut, "row long, part int, text string, begin int, end int, free_begin boolean, free_end boolean").repartition("row", "part"))
    edges = (chunks.mapInPandas(matrices, "row long, part int, matrix string").groupBy("row")
             .applyInPandas(states, "row long, part int, first_at int, first_piece string, last_at int, last_piece string"))
    parts = chunks.join(edges, ["row", "part"]).mapInPandas(ids_of, "row long, part int, ids array<int>")
    long = parts.groupBy("row").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("part", "ids"))), lambda p: p["ids"])).alias("ids"))
    return short.union(giants.select("doc_id", "row").join(long, "row").select("doc_id", "ids"))


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add `text`, the text of each row's `ids`; null ids give null."""
    with open(model_file, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = PieceModel(shared.value)
        for ids in batches:
            yield ids.map(lambda x: None if x is None else model.decode(x))

    return encoded.withColumn("text", decode("ids"))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Ids of the table `documents` and the text they decode to.

    `tokenizers` is the folder of the model file, by default the one that the
    environment variable TOKENIZER_DIR names.
    """
    return encode_stage(spark, read_table(spark, tables_dir, "documents"), tables_dir, tokenizers)


def encode_stage(spark: SparkSession, documents: DataFrame, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Ids of the given documents: doc_id, n_tokens, ids and the decoded text."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return decode_documents(encode_documents(documents, file), file).select("doc_id", F.size("ids").alias("n_tokens"), "ids", "text")
