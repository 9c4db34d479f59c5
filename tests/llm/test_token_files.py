"""Token files against the tokenizers library."""

import os
import random
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from aidlens.llm import token_files

DOCS = "doc_id long, text string, start long"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts():
    """Nulls, control characters, special tokens as plain text, a very long word and a very long text."""
    rng = random.Random(4)
    words = ["it's", "Σας", "<|endoftext|>", "<|startoftext|>x", "a\x1cb", "\x85", "　", "tab\there", "é" * 700, "42", "!?", "\x1f"]
    return [None, "", " ", "x" * 5000, *(" ".join(rng.choices(words, k=rng.randrange(30))) for _ in range(300)), "many words " * 20_000]


def test_places_and_checksums_equal_the_library(spark, tokenizer, tmp_path):
    texts = made_up_texts()
    library = Tokenizer.from_file(tokenizer)
    want, start = [], 0
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    rows = list(enumerate(texts))
    random.Random(5).shuffle(rows)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], DOCS)
    shards = token_files.write_token_files(docs, tokenizer, f"file://{tmp_path}", 2)
    found = token_files.read_token_files(shards).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == want


def test_no_documents_give_no_files(spark, tokenizer, tmp_path):
    shards = token_files.write_token_files(spark.createDataFrame([], DOCS), tokenizer, f"file://{tmp_path}", 2)
    assert shards.count() == 0 and token_files.read_token_files(shards).count() == 0


def test_words_cut_into_pieces_get_the_ids_of_the_whole_text(tokenizer):
    library = Tokenizer.from_file(tokenizer)
    # Made-up words: letters that compose or lower-case in several ways, control characters and apostrophes.
    words = ["J\u030c", "\u0130x", "\u0301e", "\u0120", "Ž7", "ß", "漢字", "\x00a", "b\x7f", "a\x1cb", "don't", "%%%'S", "I'LL", "x²", "=\u0338", "ÿ", "Word,", "word"]
    rng = random.Random(6)
    texts = [*words, " \x1d ", *("  ".join(rng.choices(words, k=40)) for _ in range(50))]
    want = [struct.pack(f"<{len(ids)}I", *ids) for ids in (library.encode(t, add_special_tokens=False).ids for t in texts)]
    encoder = token_files.ChunkEncoder(library.to_str())
    assert encoder.encode(texts) == want and encoder.encode(texts) == want


def test_a_known_word_with_other_capitals_or_punctuation_is_not_encoded_anew(tokenizer):
    encoder = token_files.ChunkEncoder(Tokenizer.from_file(tokenizer).to_str())
    encoder.encode(["harvest , !"])
    known = len(encoder.pieces)
    encoder.encode(["Harvest, HARVEST! harvest,"])
    assert len(encoder.pieces) == known
