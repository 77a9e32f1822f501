"""Token counts and the BPE transducer against the tokenizer libraries, on made-up texts."""

import base64
import hashlib
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fitloom.llm import bpe_transducer, token_counts

POOL = "abcdefgh ththe  \n\t.,;'sSΣσ0123É éßüñ你好世界ع😀👩 \x1c\x85İ|<>_-"


def _texts():
    rng = random.Random(4)
    texts = ["".join(rng.choice(POOL) for _ in range(rng.randint(0, 80))) for _ in range(400)]
    return [None, "", " ", "a" * 4000, "<|endoftext|>x <|startoftext|>", "1 " * 3000, *texts, texts[0]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(_texts())], "doc_id long, text string, ids string")


def test_counts_match_the_library(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = {r.doc_id: r.n for r in docs.select("doc_id", token_counts.token_count("text").alias("n")).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(_texts())}
    assert docs.limit(0).select(token_counts.token_count("text")).count() == 0


def test_ids_match_the_library_and_decode_to_the_text(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("multi", pat_str=bpe_transducer.SPLIT, mergeable_ranks=ranks, special_tokens={})
    ids = docs.select("doc_id", "text", bpe_transducer.encode("text").alias("ids"))
    both = ids.select("doc_id", "text", "ids", bpe_transducer.decode("ids").alias("back")).collect()
    assert all(r.ids == library.encode_ordinary(r.text or "") and r.back == (r.text or "") for r in both)
    assert len(both) == len(_texts())
    assert docs.select(bpe_transducer.decode(F.lit(None).cast("array<int>")).alias("x")).first().x is None


def test_small_tables_change_nothing(monkeypatch):
    ranks = bpe_transducer.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    rng = random.Random(5)
    texts = [*_texts(), *("".join(rng.choice("abtheinrsao ") for _ in range(rng.randint(1, 300))) for _ in range(300))]
    want = [x.tolist() for x in bpe_transducer.Transducer(ranks).encode(texts)]
    for name, size in {"MEMO": 3, "MOVES": 5, "GROUP": 50, "SLOTS": 8, "LONG": 6}.items():
        monkeypatch.setattr(bpe_transducer, name, size)
    assert [x.tolist() for x in bpe_transducer.Transducer(ranks).encode(texts)] == want
    library = tiktoken.Encoding("multi", pat_str=bpe_transducer.SPLIT, mergeable_ranks=ranks, special_tokens={})
    assert want == [library.encode_ordinary(t or "") for t in texts]


def test_stream_decodes_bytes_cut_anywhere():
    rng = random.Random(9)
    for _ in range(300):
        data = bytearray("aé你😀\n".encode() * 3)
        for _ in range(rng.randint(0, 3)):
            data[rng.randrange(len(data))] = rng.randrange(256)
        stream, at, out = bpe_transducer.Utf8Stream(), 0, ""
        while at < len(data):
            n = rng.randint(1, 4)
            out += stream.feed(bytes(data[at : at + n]))
            at += n
        assert out + stream.finish() == data.decode("utf-8", "replace")


def test_digests_of_ids_and_decoded_text(spark):
    texts = ["", None, "Hello, wörld! 😀", "a  b\n\n c" * 300, "\u3000 x\x00y " * 20]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = docs.select("doc_id", bpe_transducer.encode("text").alias("ids"), bpe_transducer.round_trip("text").alias("x")).select("doc_id", "ids", "x.*").collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.n_tokens == len(r.ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, r.ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
