"""Packing: gapless sequences, token digests and the sum-of-squares rule against a plain version."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from fitloom.llm import packing


def _slow_place(sizes, capacity):
    opened, full, out = [], 0, []
    for s in sizes:
        counts = Counter(g for g, _ in opened if g < capacity)
        def cost(gap):
            after = counts.copy()
            if gap < capacity:
                after[gap] -= 1
            if 0 < gap - s < capacity:
                after[gap - s] += 1
            return sum(v * v for v in after.values())
        options = sorted({g for g, _ in opened if g >= s} | {capacity}, key=lambda g: (cost(g), g))
        out.append(cost(options[0]))
        if options[0] != capacity:
            opened.remove(next(o for o in opened if o[0] == options[0]))
        if options[0] > s:
            opened.append((options[0] - s, 0))
    return out


def test_each_piece_minimises_the_sum_of_squares():
    rng = random.Random(5)
    sizes = [rng.randint(1, 19) for _ in range(150)]
    sequence, offset = packing.place(sizes, 20)
    filled, costs = defaultdict(int), []
    for s, q, o in zip(sizes, sequence, offset, strict=True):
        assert filled[q] == o
        filled[q] += s
        costs.append(sum(v * v for v in Counter(20 - f for f in filled.values() if f < 20).values()))
    assert max(filled.values()) <= 20 and costs == _slow_place(sizes, 20)


def test_documents_fill_sequences_without_gaps(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choice(["the", "Ünder", "x1 ", "\n\n", "antidis"]) for _ in range(int(rng.paretovariate(0.8) * 5) % 4000)), "s")
            for i in range(300)] + [(None, None, "s"), (1, "", "s"), (400, "a<|endoftext|>b", "s"), (401, "word " * 60_000, "s")]
    rows.append(rows[5])
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    got = packing.pack_documents(docs, 256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter()
    for doc_id, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        head = len(ids) % 256
        ends = ([head] if head else []) + list(range(head + 256, len(ids) + 1, 256))
        for p, (a, b) in enumerate(zip([0, *ends], ends, strict=False)):
            want[(doc_id, p, a, b - a, zlib.crc32(ids[a:b].tobytes()))] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    filled = defaultdict(list)
    for r in got:
        filled[r.sequence_id].append((r.offset, r.length))
    for parts in filled.values():
        at = 0
        for o, n in sorted(parts):
            assert o == at
            at += n
        assert at <= 256
    assert len(filled) <= 1.02 * sum(r.length for r in got) / 256 + 1
    assert packing.pack_documents(docs.limit(0), 256).count() == 0


def test_blocks_keep_their_sequences_apart(spark):
    pieces = spark.range(900).selectExpr("id", "1 + id % 50 as length").drop("id")
    got = packing.pack(pieces, 64, block=200).groupBy("sequence_id").sum("length").collect()
    assert max(r[1] for r in got) <= 64


def test_a_very_long_run_of_blanks_is_packed():
    text = "x" + " " * 1_200_000 + "y"
    want = packing._patient_tokenizer(None).encode(text, add_special_tokens=False).ids
    assert packing.encode(text, packing.byte_encoder()) == want
    assert packing.encode("a <|endoftext|> b", packing.byte_encoder()) == packing._patient_tokenizer(None).encode("a <|endoftext|> b", add_special_tokens=False).ids
