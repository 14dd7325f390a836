"""Sources mixed to weights, on rows made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from spendstream.llm import mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    r = random.Random(2)
    sizes = {"a": 300, "b": 40, "é": 5, "": 30, None: 60, "z": 8}
    rows = [(i, s, " ".join("w%d" % r.randrange(9) for _ in range(r.choice([0, 1, 5, 30])))) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    return [*rows, (900, "a", None), (901, "a", "long\u0085word " * 4000), (902, "nothing", None), (None, "b", "no id"), (None, "b", "no id"), (0, *rows[0][1:])]


def plain_targets(sizes, weights, most):
    total, full = sum(sizes.values()), set()
    while True:
        free = [s for s in sizes if s not in full]
        left = total - sum(most * sizes[s] for s in full)
        share = {s: left * weights[s] / sum(weights[t] for t in free) for s in free}
        over = {s for s in free if share[s] >= most * sizes[s]}
        if not over:
            return {s: share.get(s, most * sizes[s]) for s in sizes}
        full |= over


def mix(spark, rows):
    # ``size`` and ``taken`` clash with columns that the operator adds.
    documents = spark.createDataFrame([(*row, "old", 1) for row in rows], "doc_id long, source string, text string, size string, taken int")
    return mixing.mix_sources(documents, mixing.weights_by_rank(documents, [1, 2, 3]))


@pytest.mark.parametrize("stretch", [1 << 17, 16])
def test_sources_reach_their_targets(spark, rows, monkeypatch, stretch):
    monkeypatch.setattr(mixing, "STRETCH", stretch)
    mixed = mix(spark, rows).collect()
    assert Counter((r.doc_id, r.source, r.text) for r in mixed) == Counter(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in mixed:
        size = len(WORD.findall(r.text or ""))
        assert r["size"] == size and 0 <= r.taken <= 3 * size
        assert r.taken == r.passes * size + len(WORD.findall(r.part or ""))
        sizes[r.source] += size
        taken[r.source] += r.taken
    names = sorted(sizes, key=lambda s: (s is None, s))
    targets = plain_targets(sizes, {s: 1 + i % 3 for i, s in enumerate(names)}, 3)
    for r in mixed:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    for s in names:
        assert -2 <= taken[s] - targets[s] <= 1e-6, s
    # Within a source, documents differ by one pass at most, and one is cut.
    for s in names:
        own = [r for r in mixed if r.source == s and r["size"]]
        assert len({r.passes for r in own}) <= 2 and len({r.doc_id for r in own if r.part}) <= 1


def test_reruns_agree_and_texts_follow(spark, rows):
    first, second = mix(spark, rows), mix(spark, rows[::-1])
    key = lambda r: (r.doc_id is None, r.doc_id, r.source, r.text, r.taken)
    assert sorted(map(key, first.collect()), key=repr) == sorted(map(key, second.collect()), key=repr)
    words = sum(len(WORD.findall(r.text)) for r in mixing.mixed_texts(first).collect())
    assert words == sum(r.taken for r in first.collect())


def test_empty_table(spark, rows):
    assert mix(spark, rows[:1]).where("false").count() == 0
    documents = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixing.mix_sources(documents, mixing.weights_by_rank(documents, [1])).count() == 0
