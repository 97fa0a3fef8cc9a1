"""Token ids in compressed files of bit planes.

Documents lie end to end in ascending order of their ids. Their token ids are
cut into blocks of fixed size; each block is transposed, so that all lowest
bits come first, then all second bits, and so on, and every plane is
compressed by itself with zstandard. High planes are nearly constant and take
almost no room.

A store is a folder with two Parquet tables, written by Spark so that a lost
executor leaves no half-written file: `blocks` holds the planes of each block,
and `index` says where each document lies. Partitions of the documents are
packed independently; a block is named by (shard, block).
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wordspace.session import new_work_dir
from wordspace.sources.tables import read_table

#: Token ids in a block.
BLOCK = 1 << 16
VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 2
#: Pieces of plain texts, and other words, whose ids a Python worker remembers.
REMEMBERED = 250_000
#: Letters of Latin-1, which lower-case and spell alike everywhere.
LETTERS = "".join(chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha())
#: Text of those letters and ASCII; `<` may start a special token.
PLAIN = re.compile(f"[ \\t\\n!-;=-~{LETTERS}]*")


def to_planes(ids: np.ndarray, compressor: zstandard.ZstdCompressor) -> list[bytes]:
    """The bit planes of 32-bit ids, lowest first, each compressed; planes above the highest set bit are left out."""
    width = int(ids.max(initial=0)).bit_length()
    return [compressor.compress(np.packbits((ids >> np.uint32(bit)).astype(np.uint8) & 1, bitorder="little").tobytes()) for bit in range(width)]


def from_planes(planes: list[bytes], size: int, decompressor: zstandard.ZstdDecompressor) -> np.ndarray:
    """The ids of a block of `size` ids."""
    ids = np.zeros(size, np.uint32)
    for bit, plane in enumerate(planes):
        ids |= np.unpackbits(np.frombuffer(decompressor.decompress(plane), np.uint8), count=size, bitorder="little").astype(np.uint32) << np.uint32(bit)
    return ids


class PieceIds(dict):
    """Ids of pieces as bytes, from the tokenizer's merges, each worked out once."""

    def __init__(self, library: Tokenizer) -> None:
        self.merge = library.model.tokenize
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = str.maketrans({letter: spell(letter)[0][0] for letter in LETTERS})

    def __missing__(self, piece: str) -> bytes:
        self[piece] = ids = to_bytes([token.id for token in self.merge(piece.translate(self.spelling))])
        return ids


class WordEncoder:
    """Ids of whole texts, as the tokenizers library gives them.

    The tokenizer drops spaces and never joins what they separate, so a
    text's ids are those of its parts between spaces and line feeds. Where it
    cuts lower-cased texts by a pattern before merging bytes, plain stretches
    are cut here, and each distinct piece is merged once. Other words go to
    the library, each distinct one once.
    """

    def __init__(self, definition: str) -> None:
        self.library = Tokenizer.from_str(definition)
        self.cut = piece_pattern(definition)
        self.pieces = PieceIds(self.library)
        self.others: dict[str, bytes] = {}

    def encode(self, texts: list[str | None], end_id: int) -> Iterator[np.ndarray]:
        for remembered in (self.others, self.pieces):
            if len(remembered) > REMEMBERED:
                remembered.clear()
        stretches = [self._stretches(t or "") for t in texts]
        new = list({w for held in stretches for plain, words in held if not plain for w in words}.difference(self.others))
        found = self.library.encode_batch_fast(new, add_special_tokens=False)
        self.others.update((word, to_bytes(x.ids)) for word, x in zip(new, found, strict=True))
        end = to_bytes([end_id])
        for held in stretches:
            ids: list[bytes] = []
            for plain, words in held:
                ids += map(self.pieces.__getitem__, self.cut.findall(" ".join(words).lower())) if plain else map(self.others.__getitem__, words)
            yield np.frombuffer(b"".join([*ids, end]), np.uint32)

    def _stretches(self, text: str) -> list[tuple[bool, list[str]]]:
        """The text as stretches of words that are all plain or all not; a plain text stays whole."""
        if self._is_plain(text):
            return [(True, [text])]
        return [(plain, list(words)) for plain, words in groupby(text.replace("\n", " ").split(" "), self._is_plain)]

    def _is_plain(self, text: str) -> bool:
        return self.cut is not None and PLAIN.fullmatch(text) is not None


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python worker; Spark gives one worker many tasks, and each goes on with the words known so far."""
    return WordEncoder(definition)


def to_bytes(ids: Iterable[int]) -> bytes:
    """Ids as unsigned 32-bit integers."""
    return array("I", ids).tobytes()


def piece_pattern(definition: str) -> re.Pattern | None:
    """The pattern that cuts plain lower-cased text into pieces, or None for a tokenizer that works otherwise."""
    parts = json.loads(definition)
    normal, cuts = ((parts[key] or {}).get(steps, []) for key, steps in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers")))
    as_known = ([step["type"] for step in normal] == ["NFC", "Replace", "Lowercase"] and [step["type"] for step in cuts] == ["Split", "ByteLevel"]
                and cuts[0]["behavior"] == "Removed" and cuts[0]["invert"] and not cuts[1]["use_regex"] and not cuts[1]["add_prefix_space"])
    if not as_known:
        return None
    # Plain text has few letters and digits, so they can be named.
    pattern = cuts[0]["pattern"]["Regex"].replace(r"\p{L}", "a-z" + LETTERS.lower()).replace(r"\p{N}", "0-9")
    return None if r"\p" in pattern else re.compile(pattern)


def write_token_files(documents: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Encode texts and write them as a token store into the new folder `folder`.

    `vocabulary` is the path of a tokenizers file, read by the driver. Takes
    doc_id and text; each text gets `end_id` after its ids, so a null or empty
    one has that id alone. Rows are ordered by doc_id, nulls first; repeated
    rows stay. Only texts are shuffled, by ranges of doc_id.
    """
    spark = documents.sparkSession
    with open(vocabulary, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def pack(batches):
        encoder, compressor = word_encoder(shared.value), zstandard.ZstdCompressor(level=3)
        shard, start, block, rest = None, 0, 0, np.zeros(0, np.uint32)
        for batch in batches:
            shard = batch["shard"][0].as_py() if batch.num_rows else shard
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                ids = list(encoder.encode(part["text"].to_pylist(), end_id))
                ends = start + np.cumsum([len(x) for x in ids])
                yield _rows(shard, doc_id=part["doc_id"], start=np.append(start, ends[:-1]), size=np.diff(ends, prepend=start))
                start, rest = int(ends[-1]), np.concatenate([rest, *ids])
                while len(rest) >= BLOCK:
                    yield _rows(shard, block=[block], size=[BLOCK], planes=[to_planes(rest[:BLOCK], compressor)])
                    block, rest = block + 1, rest[BLOCK:]
        if len(rest):
            yield _rows(shard, block=[block], size=[len(rest)], planes=[to_planes(rest, compressor)])

    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("shard", F.spark_partition_id()))
    packed = ordered.mapInArrow(pack, "shard int, doc_id long, start long, block int, size long, planes array<binary>")
    packed.withColumn("kind", F.when(F.col("planes").isNull(), "index").otherwise("blocks")).write.partitionBy("kind").parquet(folder)


def _rows(shard: int, **columns) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "block": pa.int32(), "size": pa.int64(), "planes": pa.list_(pa.binary())}
    size = len(columns["size"])
    held = [columns[c] if isinstance(columns.get(c), pa.Array) else pa.array(columns[c], t) if c in columns else pa.nulls(size, t) for c, t in kinds.items()]
    return pa.RecordBatch.from_arrays([pa.array([shard] * size, pa.int32()), *held], ["shard", *kinds])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a token store: doc_id, start (ids of all documents before it), n_tokens, ids and ids_crc32.

    The last is the checksum of the ids as little-endian unsigned 32-bit
    integers. A shard's blocks and documents pass through a task in their
    order, so each block is unpacked once and dealt out at once.
    """
    store = spark.read.schema("shard int, doc_id long, start long, block int, size long, planes array<binary>, kind string").parquet(folder)
    before = F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))  # a row for each shard
    shards = (store.where("kind = 'index'").groupBy("shard").agg(F.sum("size").alias("total"))
              .select("shard", F.coalesce(before, F.lit(0)).alias("offset")))

    def deal(documents, blocks):
        """Rows for the documents whose ids are all there; the other documents, and the ids left."""
        ends = np.cumsum([0, *(d[3] for d in documents)])
        ids = np.concatenate(blocks).astype("<u4", copy=False)
        count = int(np.searchsorted(ends, len(ids), "right")) - 1
        shard, doc_id, at, size = zip(*documents[:count], strict=True)
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:count], ends[1:], strict=False)]
        lists = pa.ListArray.from_arrays(pa.array(ends[:count + 1], pa.int32()), pa.array(ids[:ends[count]].astype(np.int32)))
        return pa.RecordBatch.from_arrays(
            [pa.array(shard, pa.int32()), pa.array(doc_id, pa.int64()), pa.array(at, pa.int64()), pa.array(size, pa.int64()), lists, pa.array(sums, pa.int64())],
            ["shard", "doc_id", "at", "n_tokens", "ids", "ids_crc32"]), documents[count:], [ids[ends[count]:]]

    def unpack(batches):
        decompressor = zstandard.ZstdDecompressor()
        documents, blocks, held = [], [], 0  # in order, not dealt out yet; a block comes before the documents that start in it
        for batch in batches:
            planes = batch["planes"]
            for i, row in enumerate(zip(*(batch[c].to_pylist() for c in ("shard", "doc_id", "at", "size")), strict=True)):
                if not planes[i].is_valid:
                    documents.append(row)
                    continue
                if documents and documents[0][3] <= held:
                    rows, documents, blocks = deal(documents, blocks)
                    held = len(blocks[0])
                    yield rows
                blocks.append(from_planes(planes[i].as_py(), row[3], decompressor))
                held += row[3]
        if documents:
            yield deal(documents, blocks)[0]

    place = F.coalesce("start", F.col("block").cast("long") * BLOCK).alias("at")
    found = (store.select("shard", "doc_id", place, "size", "planes").repartition("shard").sortWithinPartitions("shard", "at", F.col("planes").isNull())
             .mapInArrow(unpack, "shard int, doc_id long, at long, n_tokens long, ids array<int>, ids_crc32 long"))
    return found.join(F.broadcast(shards), "shard").select("doc_id", (F.col("at") + F.col("offset")).alias("start"), "n_tokens", "ids", "ids_crc32")


def stored_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ids of the table `documents` as token files and read them back.

    `tokenizers` is the folder of the vocabulary file, by default the one that
    the environment variable TOKENIZER_DIR names. Returns doc_id, start,
    n_tokens and ids_crc32, the checksum of the ids as little-endian unsigned
    32-bit integers.
    """
    folder = new_work_dir(spark, "tokens")
    write_token_files(read_table(spark, tables_dir, "documents"), folder, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32")
