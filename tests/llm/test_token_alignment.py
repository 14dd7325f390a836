"""Aligned tokens against the tokenizers' own output on whole texts, made up for the test."""

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from spendstream.llm import token_alignment

PARTS = ["a", "the", "Hello", "é", " ", " ", "  ", "\n", "\t", " ", "中", "国。", "🙂", "1", "23", "'s", "<s>", "<|endoftext|>", "▁", "\0", "\x85", "!=", "ﬁ"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(6)
    made = ["".join(r.choices(PARTS, k=r.randint(1, 30))) for _ in range(300)]
    return [*made, made[0], None, "", " ", "  ", "a ", "unbroken" * 2000, "one two " * 3000]


def plain_groups(pair, text):
    """Groups of whole texts by comparing all ends, or none."""
    if not text:
        return []
    a, b = pair.a.encode(" " + text, add_special_tokens=False).ids, pair.b.encode(text)
    parts = [[known[i] for i in ids] for known, ids in ((pair.a_bytes, a), (pair.b_bytes, b))]
    if any(b"".join(p) != (" " + text).encode() for p in parts):
        return []
    ends = [{end: i + 1 for i, end in enumerate(accumulate(map(len, p)))} for p in parts]
    groups, i, j = [], 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        groups.append((a[i : ends[0][end]], b[j : ends[1][end]]))
        i, j = ends[0][end], ends[1][end]
    return groups


def test_equals_whole_texts(spark, files, texts):
    pair = token_alignment.TokenPair(*files).load()
    expected = {i: plain_groups(pair, text) for i, text in enumerate(texts)}
    assert 50 < sum(map(bool, expected.values())) < len(texts) - 50
    counts = Counter((a[-1], b[-1]) for groups in expected.values() for a, b in groups)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    # ``n_a`` clashes with a column of the result.
    documents = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, n_a string")
    rows = token_alignment.align_tokens(documents.repartition(5), *files).collect()
    assert len(rows) == len(texts)
    for r in rows:
        groups = expected[r.doc_id]
        links = [(a[-1], b[-1]) for a, b in groups]
        assert r.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert (r.n_a, r.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert (r.n_groups, r.n_links) == (len(groups), len(links))
        assert r.n_best == sum(counts[link] == most[link[1]] for link in links)
        assert r.count_sum == sum(counts[link] for link in links)
    assert token_alignment.align_tokens(documents.where("false"), *files).count() == 0


def test_shared_ends():
    r = np.random.default_rng(2)
    for _ in range(300):
        a, b = (np.unique(r.integers(0, 40, r.integers(0, 30))) for _ in range(2))
        i, j = token_alignment.shared_ends(a, b)
        assert a[i].tolist() == b[j].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
