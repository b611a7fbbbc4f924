"""Token files give back exactly the ids that went in."""

import os
import random
import zlib

import numpy as np
import pytest

from spells.llm import token_files


def vocabulary(ending):
    return os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{ending}")


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(vocabulary("json"))


def test_grammar_restores_every_stretch():
    draw = np.random.default_rng(1)
    for ids in ([], [2], [5] * 999, [7, 7, 2] * 400, draw.zipf(1.3, 30_000) % 500, np.tile(draw.integers(0, 90, 50), 80)):
        ids = np.array(ids, dtype=np.uint32)
        symbols, grammar = token_files.compress(ids, 500)
        assert (grammar.expand(symbols) == ids).all() and len(symbols) <= len(ids)
        assert grammar.sizes(symbols).sum() == len(ids)
        assert not (grammar.pairs == 2).any()
    assert len(symbols) < len(ids) / 4


def test_texts_are_encoded_as_by_the_tokenizers_library(tokenizer):
    with open(vocabulary("json"), encoding="utf-8") as v, open(vocabulary("tiktoken"), encoding="ascii") as r:
        encoder = token_files.Encoder(v.read(), r.read())
    draw = random.Random(4)
    ranges = [(32, 127), (1, 0x250), (0x2000, 0x3100), (0x10000, 0x1FAFF)]
    texts = ["".join(chr(draw.randrange(*draw.choice(ranges))) for _ in range(40)) for _ in range(500)]
    for text in [*texts, "", "a <|endoftext|> b", "it's  \n\n 1st\t", "\x85​ x"]:
        assert encoder.encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("block_ids", [1 << 20, 50])
def test_files_hold_all_documents_in_order(spark, scratch, tokenizer, block_ids):
    texts = ["one two three " * 40, None, "", "# a heading # " * 30, "x" * 5000, "one two three " * 40, "<|endoftext|>"]
    rows = [(100 - i, t, i) for i, t in enumerate(texts * 3)] + [(None, "no key", 0), (100, texts[0], 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(4)
    token_files.write_token_files(documents, f"{scratch}/files", vocabulary("json"), vocabulary("tiktoken"), block_ids=block_ids)
    got = sorted(token_files.documents_in_files(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    start = 0
    for r, (key, text, _) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0])), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(r) == (key, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    for block in spark.read.parquet(f"{scratch}/files").collect():
        for n, size in enumerate(block["n_ids"]):
            whole = token_files.read_ids(block, n)
            assert len(whole) == size and whole[-1] == 2
            assert (token_files.read_ids(block, n, size // 3, 7) == whole[size // 3:size // 3 + 7]).all()


def test_no_documents(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(none, f"{scratch}/none", vocabulary("json"), vocabulary("tiktoken"))
    assert token_files.documents_in_files(spark, f"{scratch}/none").collect() == []
