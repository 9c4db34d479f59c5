"""Token ids in binary shard files, stored as compressed byte planes.

``write_token_files`` sorts documents by id into ranges and writes one shard per
range.  A shard is read without Spark as easily as with it::

    b"PLANES01"
    for each block of 65,536 ids (the last may be shorter), for each of the four
        bytes of a little-endian unsigned 32-bit id, lowest first: those bytes of
        all ids of the block, compressed with zstandard
    a zstandard-compressed Arrow stream: one row per document (doc_id, n_tokens),
        with the chunk index in its schema metadata
    length of that stream as an unsigned 64-bit integer

The chunk index lists each block's file offset, number of ids and compressed
plane lengths.  Ids of a vocabulary use few distinct high bytes, so apart from
the low bytes the planes shrink to almost nothing.

A shard's name is new for every attempt of its task.  The index table, written by
Spark's committer, names the shards of the attempts that counted; what a lost
executor leaves behind is never read.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.models import Model
from tokenizers.pre_tokenizers import ByteLevel, Sequence, Split

from aidlens.llm.tables import corpus_table, stored
from aidlens.llm.word_bpe import SPACES, read_tokenizer
from aidlens.session import run_folder

MAGIC = b"PLANES01"
BLOCK_IDS = 65_536
REMEMBERED_WORDS = 1_000_000
REMEMBERED_PIECES = 300_000
LONG_CHUNK = 256
MORE_SPLITS = "\x1c\x1d\x1e\x1f"  # white space to str.split, but not to the tokenizer
BETWEEN = b"\xff" * 4  # between the ids of two words: the highest byte of an id is never 255
BYTE_LEVEL_SPACE = "\u0120"
SHARDS = "path string, docs long, n_tokens long, first_doc_id long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def word_pattern(pre_tokenizer: dict | None) -> str | None:
    """The pattern whose matches are a byte-level tokenizer's pieces, if it cuts text by just that."""
    match (pre_tokenizer or {}).get("pretokenizers"):
        case [{"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
              {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}]:
            return pattern
    return None


class PieceIds(dict):
    """Ids of the pieces that a tokenizer cuts words into, from its model when first asked for."""

    def __init__(self, model: Model):
        self.tokenize = model.tokenize
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.update({" ": BETWEEN, BYTE_LEVEL_SPACE: BETWEEN})

    def __missing__(self, piece: str) -> bytes:
        ids = [t.id for t in self.tokenize(piece)]
        found = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= LONG_CHUNK:
            self[piece] = found
        return found


class ChunkEncoder:
    """Encodes texts with the tokenizers library, remembering the ids of recurring words.

    For tokenizers that drop white space, no token spans it: encoding the words
    one by one gives the ids of the whole text.  New words are often known ones with
    other capitals or punctuation.  So where the tokenizer cuts words by a pattern,
    they are cut first, and only new pieces go through the library's model.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.normalize = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        self.spaces = re.compile(f"[{SPACES}]+")
        self.known: dict[str, bytes] = {}
        self.pieces = PieceIds(self.tokenizer.model)
        added = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.added = added | set(map(self.normalize, added))
        self.pattern = word_pattern(json.loads(tokenizer_json)["pre_tokenizer"])
        if self.pattern:
            with_spaces = f"{self.pattern}| "
            self.cut_ascii = regex.compile(with_spaces).findall
            self.cut = Sequence([Split(Regex(with_spaces), "removed", invert=True), ByteLevel(add_prefix_space=False, use_regex=False)])

    def split(self, text: str) -> list[str]:
        """The text's words.  ``str.split`` is faster but also cuts at four control characters."""
        return [c for c in self.spaces.split(text) if c] if any(c in text for c in MORE_SPLITS) else text.split()

    def ids(self, chunks: list[str]) -> list[bytes]:
        """Ids of each of many short chunks."""
        joined = " ".join(chunks)
        text = self.normalize(joined)
        # Added tokens are looked for before anything is cut.
        if self.pattern and not any(t in joined or t in text for t in self.added):
            if text.isascii() and text.isprintable():
                pieces = self.cut_ascii(text)
            else:
                pieces = [piece for piece, _ in self.cut.pre_tokenize_str(text)]
            found = b"".join([self.pieces[p] for p in pieces]).split(BETWEEN)
            if len(found) == len(chunks):
                return found
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.split(t) for t in texts]
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        if len(self.pieces) > REMEMBERED_PIECES:
            self.pieces.forget()
        new = set().union(*split).difference(known)
        for some in ([c for c in new if c.isascii()], [c for c in new if not c.isascii()]):
            for at in range(0, len(some), 1_000):
                part = some[at : at + 1_000]
                known.update(zip(part, self.ids(part), strict=True))
        out = [b"".join([known[c] for c in chunks]) for chunks in split]
        for chunk in new:
            if len(chunk) > LONG_CHUNK:
                del known[chunk]
        return out


@lru_cache(maxsize=2)
def loaded(tokenizer_json: str) -> ChunkEncoder:
    return ChunkEncoder(tokenizer_json)


def to_planes(ids: bytes, codec: zstandard.ZstdCompressor) -> list[bytes]:
    return [codec.compress(np.ascontiguousarray(plane)) for plane in np.frombuffer(ids, np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes], codec: zstandard.ZstdDecompressor) -> bytes:
    return np.stack([np.frombuffer(codec.decompress(p), np.uint8) for p in planes], axis=1).tobytes()


class ShardWriter:
    """Writes one shard file, holding one block of ids at a time."""

    def __init__(self, path: str):
        store, inner = fs.FileSystem.from_uri(path)
        store.create_dir(os.path.dirname(inner), recursive=True)
        self.path, self.file, self.codec = path, store.open_output_stream(inner, compression=None), zstandard.ZstdCompressor(3)
        self.file.write(MAGIC)
        self.at, self.waiting, self.chunks, self.doc_ids, self.lengths = len(MAGIC), bytearray(), [], [], []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids) // 4)
        self.waiting += ids
        while len(self.waiting) >= 4 * BLOCK_IDS:
            self._block(4 * BLOCK_IDS)

    def _block(self, size: int) -> None:
        planes = to_planes(bytes(self.waiting[:size]), self.codec)
        del self.waiting[:size]
        self.chunks.append([self.at, size // 4, [len(p) for p in planes]])
        for plane in planes:
            self.file.write(plane)
            self.at += len(plane)

    def close(self) -> tuple[str, int, int, int | None]:
        if self.waiting:
            self._block(len(self.waiting))
        docs = pa.table({"doc_id": pa.array(self.doc_ids, pa.int64()), "n_tokens": pa.array(self.lengths, pa.int64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, docs.schema.with_metadata({"chunks": json.dumps(self.chunks)})) as stream:
            stream.write_table(docs)
        footer = self.codec.compress(sink.getvalue())
        self.file.write(footer + struct.pack("<Q", len(footer)))
        self.file.close()
        return self.path, len(self.lengths), sum(self.lengths), next((i for i in self.doc_ids if i is not None), None)


def read_shard(path: str) -> Iterator[tuple[int | None, bytes]]:
    """Every document of a shard, in order: its id and its token ids as little-endian unsigned 32-bit integers."""
    store, inner = fs.FileSystem.from_uri(path)
    codec = zstandard.ZstdDecompressor()
    with store.open_input_file(inner) as file:
        size = file.size()
        (length,) = struct.unpack("<Q", file.read_at(8, size - 8))
        docs = pa.ipc.open_stream(codec.decompress(file.read_at(length, size - 8 - length))).read_all()
        chunks = iter(json.loads(docs.schema.metadata[b"chunks"]))
        ready = bytearray()
        for doc_id, n in zip(docs["doc_id"].to_pylist(), docs["n_tokens"].to_pylist(), strict=True):
            while len(ready) < 4 * n:
                at, _, planes = next(chunks)
                offsets = np.cumsum([at, *planes]).tolist()
                ready += from_planes([file.read_at(b - a, a) for a, b in zip(offsets, offsets[1:])], codec)
            yield doc_id, bytes(ready[: 4 * n])
            del ready[: 4 * n]


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode whole texts and write them to shards under ``folder``, in ascending id order.

    ``end_id`` follows each document's ids.  Null texts count as empty, null ids
    come first.  Returns the index of shards: path, docs, n_tokens,
    first_doc_id, and start (ids in all shards before it).
    """
    spec, end = read_tokenizer(tokenizer_path), struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                writer = writer or ShardWriter(f"{folder}/{uuid.uuid4().hex}.planes")
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), loaded(spec).encode(texts), strict=True):
                    writer.add(doc_id, ids + end)
        if writer:
            yield pa.RecordBatch.from_pylist([dict(zip(("path", "docs", "n_tokens", "first_doc_id"), writer.close()))],
                                             pa.schema([("path", pa.string()), ("docs", pa.int64()), ("n_tokens", pa.int64()),
                                                        ("first_doc_id", pa.int64())]))

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id", "text")
    shards = stored(ordered.mapInArrow(write, SHARDS), "token-shards")
    earlier = Window.orderBy(F.col("first_doc_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_token_files(shards: DataFrame) -> DataFrame:
    """Per document, read back from the shards: doc_id, start, n_tokens and the CRC-32 of its ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows, at = [], start
                for doc_id, ids in read_shard(path):
                    rows.append((doc_id, at, len(ids) // 4, zlib.crc32(ids)))
                    at += len(ids) // 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.select("path", "start").repartition(max(1, shards.count())).mapInArrow(
        read, DOCUMENTS)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and return where each document lies."""
    shards = write_token_files(
        corpus_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        run_folder(spark, "token-files"), end_id=2)
    return read_token_files(shards)
