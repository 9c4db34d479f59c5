"""Byte-pair encoding and decoding of texts with a word-level merge vocabulary.

Reads a tokenizer file of the kind that lower-cases, drops white space and ends
words with a suffix, and gives the same ids as the tokenizers library.  A word
is a contiguous array of part boundaries and of the ranks of adjacent pairs: the
smallest rank is looked up again and again, its boundary deleted and the ranks
beside it refreshed.  Looking through the whole array is fastest for words as
people write them; for very long strings without spaces a heap finds the same
smallest rank.

Words recur, so each worker remembers the encoding of those it has met, within
a fixed number.  Texts are encoded where they are read: nothing is shuffled.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aidlens.llm.tables import corpus_table

#: Characters that separate words; nothing is encoded across them.
SPACES = "\t\n\x0b\x0c\r \x85\xa0  -     　"
SHORT_WORD = 256
REMEMBERED_WORDS = 150_000
ROWS_AT_ONCE = 1_000
ENCODED = "n_tokens long, ids string, tokens string"
DIGESTS = "n_tokens long, ids_sha256 string, decoded_sha256 string"
NO_MERGE = 1 << 60


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordBpe:
    """Encodes text with the vocabulary, merges and special tokens of one tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        self.names = {i: t for t, i in vocab.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.letters = [vocab[c] for c in byte_letters()]
        self.last_letters = [vocab[c + suffix] for c in byte_letters()]
        merges = spec["model"]["merges"]
        self.ranks = {vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(merges)}
        self.merged = [vocab[a + b] for a, b in merges]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.normalize = Tokenizer.from_str(tokenizer_json).normalizer.normalize_str
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.spaces = re.compile(f"[{SPACES}]+")
        self.known_pieces: dict[str, list[int]] = {}
        self.known_chunks: dict[str, tuple[str, str]] = {}
        self.known_ids: dict[str, str] = {}

    def merge(self, word: bytes) -> list[int]:
        """The token ids of one word.

        ``parts`` has one entry for each stretch between two boundaries, and
        ``ranks`` one for each boundary between neighbours.
        """
        parts = [self.letters[b] for b in word[:-1]] + [self.last_letters[word[-1]]]
        if len(parts) > SHORT_WORD:
            return self.merge_long(parts)
        rank, merged = self.ranks.get, self.merged
        ranks = [rank(a << 32 | b, NO_MERGE) for a, b in zip(parts, parts[1:])]
        while ranks and (smallest := min(ranks)) != NO_MERGE:
            i = ranks.index(smallest)
            parts[i] = merged[smallest]
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank(parts[i] << 32 | parts[i + 1], NO_MERGE)
            if i:
                ranks[i - 1] = rank(parts[i - 1] << 32 | parts[i], NO_MERGE)
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """As ``merge``, with a heap of (rank, position) over linked parts."""
        after, ahead = [*range(1, len(parts)), -1], [-1, *range(len(parts) - 1)]
        heap: list[tuple[int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0 and (r := self.ranks.get(parts[i] << 32 | parts[after[i]])) is not None:
                heapq.heappush(heap, (r, i))

        for i in range(len(parts)):
            offer(i)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] < 0 or j < 0 or self.ranks.get(parts[i] << 32 | parts[j]) != rank:
                continue  # one of the two has been merged meanwhile
            parts[i], parts[j], after[i] = self.merged[rank], -1, after[j]
            if after[i] >= 0:
                ahead[after[i]] = i
            offer(ahead[i])
            offer(i)
        return [p for p in parts if p >= 0]

    def ids(self, chunk: str) -> list[int]:
        """Token ids of text without white space."""
        out, at = [], 0
        for special in [*self.specials.finditer(chunk), None]:
            plain = chunk[at : special.start() if special else len(chunk)]
            for piece in self.pieces.findall(plain.lower() if plain.isascii() else self.normalize(plain)):
                known = self.known_pieces.get(piece)
                if known is None:
                    known = self.merge(piece.encode("utf-8"))
                    if len(piece) <= SHORT_WORD:
                        self.known_pieces[piece] = known
                out += known
            if special:
                out.append(self.special[special[0]])
                at = special.end()
        if len(self.known_pieces) > REMEMBERED_WORDS:
            self.known_pieces.clear()
        return out

    def encode(self, text: str) -> tuple[str, str]:
        """Decimal ids and the tokens they decode to, each joined by single spaces."""
        known, found = self.known_chunks, []
        for chunk in self.spaces.split(text):
            if not chunk:
                continue
            pair = known.get(chunk)
            if pair is None:
                ids = self.ids(chunk)
                pair = " ".join(map(str, ids)), " ".join([self.names[i] for i in ids])
                if len(chunk) <= SHORT_WORD:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    known[chunk] = pair
            if pair[0]:
                found.append(pair)
        return " ".join([p[0] for p in found]), " ".join([p[1] for p in found])

    def encode_ids(self, text: str) -> str:
        """Decimal ids joined by single spaces, for jobs that don't decode: half the memory of ``encode``."""
        known, found = self.known_ids, []
        for chunk in self.spaces.split(text):
            ids = known.get(chunk)
            if ids is None:
                ids = " ".join(map(str, self.ids(chunk)))
                if len(chunk) <= SHORT_WORD:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    known[chunk] = ids
            if ids:
                found.append(ids)
        return " ".join(found)

    def forget(self) -> None:
        """Give back the memory of remembered words."""
        for known in (self.known_pieces, self.known_chunks, self.known_ids):
            known.clear()


@lru_cache(maxsize=2)
def loaded(tokenizer_json: str) -> WordBpe:
    """One encoder per worker process, which keeps its remembered words between tasks."""
    return WordBpe(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text: read once where the job starts and sent along, so workers need no such file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoded(text: Column, tokenizer_path: str, digests: bool = False) -> Column:
    """A struct of the text's ids and decoded tokens (``ENCODED``), or of their digests (``DIGESTS``).

    A null text counts as empty and has no tokens.
    """
    spec = read_tokenizer(tokenizer_path)

    columns = [c.split()[0] for c in (DIGESTS if digests else ENCODED).split(", ")]

    def row(bpe: WordBpe, text: str) -> tuple[int, str, str]:
        ids, tokens = bpe.encode(text)
        count = ids.count(" ") + 1 if ids else 0
        if digests:
            ids, tokens = (hashlib.sha256(s.encode()).hexdigest() for s in (ids, tokens))
        return count, ids, tokens

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = loaded(spec)
        for texts in batches:
            for at in range(0, len(texts), ROWS_AT_ONCE):
                yield pd.DataFrame([row(bpe, t or "") for t in texts[at : at + ROWS_AT_ONCE]], columns=columns)

    encode.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(encode, DIGESTS if digests else ENCODED)(text)


def with_ids(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``n_tokens`` and ``ids`` (decimal, joined by spaces) in place of their text.

    A null text counts as empty.  Meant for one step among others of a longer job: a
    worker forgets its words after every task, since later steps may get the same worker.
    """
    spec = read_tokenizer(tokenizer_path)

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = loaded(spec)
        try:
            for texts in batches:
                for at in range(0, len(texts), ROWS_AT_ONCE):
                    ids = [bpe.encode_ids(t or "") for t in texts[at : at + ROWS_AT_ONCE]]
                    yield pd.DataFrame({"n_tokens": [i.count(" ") + 1 if i else 0 for i in ids], "ids": ids})
        finally:
            bpe.forget()

    encode.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    found = F.pandas_udf(encode, "n_tokens long, ids string")(docs[text_col])
    return docs.withColumn(text_col, found).select(*[c for c in docs.columns if c != text_col], f"{text_col}.n_tokens", f"{text_col}.ids")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    docs = corpus_table(spark, folder, "documents")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return docs.select("doc_id", encoded(F.col("text"), path, digests=True).alias("t")).select("doc_id", "t.*")
