"""Tokenizers against the libraries whose results they must equal."""

import base64
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from deskpulse.llm import bpe, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
DOCS = "doc_id long, text string, n_tokens string"


def odd_texts(n, more=()):
    rnd = random.Random(5)
    signs = [*" ' \n\tstmdrevl ab1!é漢  \x1c\x85　²½_''", *more]
    made = ["".join(rnd.choices(signs, k=rnd.randint(0, 25))) for _ in range(n)]
    return ["", " ", "don't we'RE 'll", " lead", "trail ", "a \n b", "x" * 3000, "word " * 500, *made]


@pytest.fixture(scope="module")
def ranks(tokenizers_dir):
    return os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken")


def test_ids_equal_tiktoken_and_decode_to_the_text(ranks):
    data = open(ranks, "rb").read()
    vocabulary = bpe.Vocabulary(data)
    own = {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines())}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=own, special_tokens={})
    texts = odd_texts(3000, [SPECIAL])
    packed, counts = vocabulary.encode(pa.array(texts))
    for text, ids, n in zip(texts, packed.to_pylist(), counts.to_pylist()):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert n == len(ids) // 4
    assert vocabulary.decode(packed)[0].to_pylist() == [t.encode() for t in texts]


def test_crafted_words_keep_their_own_tokens(ranks, tokenizers_dir):
    # Made-up words that polynomial hashes modulo a power of two cannot tell apart.
    word = "a"
    while len(word) < 1024:
        word += word.translate(str.maketrans("ab", "ba"))
    texts = [word, word.translate(str.maketrans("ab", "ba"))]
    data = open(ranks, "rb").read()
    own = {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines())}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=own, special_tokens={})
    packed = bpe.Vocabulary(data).encode(pa.array(texts))[0].to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packed] == [library.encode_ordinary(t) for t in texts]


def test_encode_and_decode_tables(frame, ranks):
    docs = frame([(1, "two words", "x"), (2, None, None), (3, "", "y"), (3, "", "y")], DOCS)
    tokens = bpe.encode(docs, ranks)
    assert tokens.columns == ["doc_id", "text", "token_ids", "n_tokens"]  # the clashing column is replaced
    back = sorted((r["doc_id"], r["n_tokens"], bytes(r["decoded"])) for r in bpe.decode(tokens, ranks).collect())
    assert back == [(1, 2, b"two words"), (2, 0, b""), (3, 0, b""), (3, 0, b"")]
    assert bpe.encode(docs.limit(0), ranks).count() == 0


def test_every_prefix_count_equals_encoding_the_prefix(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    counter = token_counts.Counter(open(path, encoding="utf-8").read())
    library = Tokenizer.from_file(path)
    texts = [t for t in odd_texts(400, [SPECIAL]) if len(t) < 100] + [SPECIAL, f"a  {SPECIAL} b{SPECIAL}", SPECIAL[:-1]]
    for text, counts in zip(texts, counter.count(pa.array(texts)).to_pylist()):
        prefixes = [text[:i] for i in range(len(text) + 1)]
        assert counts == [len(e.ids) for e in library.encode_batch(prefixes, add_special_tokens=False)]


def test_budget_questions(frame, tokenizers_dir):
    docs = frame([(1, "one two three four", None), (2, None, None)], DOCS)
    counted = token_counts.prefix_tokens(docs, os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    rows = counted.select(
        "doc_id", token_counts.total_tokens(), token_counts.tokens_of_first(7), token_counts.characters_within(2)
    ).collect()
    assert sorted(map(tuple, rows)) == [(1, 4, 2, 7), (2, 0, 0, 0)]
