"""Each text operator against a plain computation on small rows, odd ones included."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from spendstream.llm import decontamination, language_models, nearest_vectors, piece_codec, quality, queries, quotations, set_join, sharding, substring_dedup, toxicity

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Random words, with copies, near copies, shared passages and odd rows, made up for the test."""
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 4)))
    rows = {i: [word() for _ in range(r.choice([1, 3, 7, 40, 120]))] for i in range(60)}
    shared = [word() for _ in range(40)]
    for i in range(60, 90):
        rows[i] = list(rows[r.randrange(60)])
        if i % 3:
            rows[i][r.randrange(len(rows[i]))] = word()
        if i % 5 == 0:
            rows[i][len(rows[i]) // 2 :] = shared
    plain = {i: " ".join(w) for i, w in rows.items()}
    return plain | {90: None, 91: "", 92: " \n ", 93: "x" * 5000, 94: "One\tTWO  three", 95: "one two three", 96: "a " * 3000}


@pytest.fixture(scope="module")
def documents(spark, texts):
    # ``score`` and ``n_words`` clash with columns that operators add.
    return spark.createDataFrame([(i, t, "old", None) for i, t in texts.items()], "doc_id long, text string, score string, n_words string")


def empty(documents):
    return documents.where("false")


def test_groups_of_similar_sets(documents, texts):
    sets = {}
    for i, text in texts.items():
        words = SPACE.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_groups(documents).collect()}
    assert found == {i: (len(sets[i]), label[i]) for i in sets}
    assert set_join.similar_groups(empty(documents)).count() == 0


def test_linked_sets_share_a_signature():
    r = np.random.default_rng(3)
    counts = r.integers(0, 50, 1 << set_join.COUNT_BITS)
    for size in [1, 2, 3, 4, 5, 8, 13, 40, 200]:
        for _ in range(200):
            one = r.integers(0, 2**63, size, dtype=np.uint64)
            other = one.copy()
            change = r.integers(0, size // 7 + 1)
            other[:change] = r.integers(0, 2**63, change, dtype=np.uint64)
            other = other[: max(1, size - (size // 4 - change if change < size // 4 else 0) // 2)]
            common = len(np.intersect1d(one, other))
            if 100 * common >= 75 * (len(one) + len(other) - common):
                signed = [set_join.signatures(np.unique(x), counts, 75) for x in (one, other)]
                assert len(np.intersect1d(*signed)), (size, change)


def test_unrelated_short_sets_share_no_group():
    r = np.random.default_rng(4)
    counts = np.ones(1 << set_join.COUNT_BITS, dtype=np.int64)
    signed = Counter(s for _ in range(5000) for s in set_join.signatures(np.unique(r.integers(0, 2**63, 6, dtype=np.uint64)), counts, 75).tolist())
    assert max(signed.values()) == 1


def test_parities_never_differ_more_than_their_sets():
    r = np.random.default_rng(6)
    for size in (1, 6, 90, 3000):
        pool = r.integers(0, 2**63, 2 * size, dtype=np.uint64)
        one, other = pool[:size], pool[size // 5 : size + size // 7]
        apart = sum(bin(int(x) & 2**64 - 1).count("1") for x in set_join.parities(one) ^ set_join.parities(other))
        assert apart <= len(np.setxor1d(one, other))


def test_parities_rule_out_large_sets_that_have_little_in_common():
    one, other = np.random.default_rng(7).integers(0, 2**63, (2, 3000), dtype=np.uint64)
    other[:1000] = one[:1000]
    apart = np.bitwise_count((set_join.parities(one) ^ set_join.parities(other)).view(np.uint64)).sum()
    assert apart > set_join.most_apart(3000, 3000, 75)


def test_sets_behind_several_signatures_are_one_group():
    sets, hashes = np.array([11, 12, 13], dtype=np.int64), np.array([5, 9], dtype=np.uint64)
    signed = np.ascontiguousarray(set_join._low_bytes(np.tile(hashes, 3), set_join.SIGNATURE_BYTES)).tobytes()
    columns = [pa.array([0], pa.int32()), *(pa.array([x], pa.binary()) for x in (signed, sets.tobytes(), np.full(3, 2, np.uint16).tobytes()))]
    batch = pa.RecordBatch.from_arrays(columns, names=["slice", "hashes", "owners", "sizes"])
    found = pa.Table.from_batches(list(set_join._shared_signatures(iter([batch])))).to_pydict()
    assert found["member"] == [11, 12, 13] and len(set(found["crowd"])) == 1


def test_repeated_passages(documents, texts):
    words = {i: SPACE.findall(t or "") for i, t in texts.items()}
    places = {}
    for i, w in words.items():
        for k in range(len(w) - 34):
            places.setdefault(tuple(w[k : k + 35]), []).append((i, k))
    covered = {(i, k + j) for at in places.values() if len(at) > 1 for i, k in at for j in range(35)}
    for row in substring_dedup.remove_repeats(documents).collect():
        kept = [w for k, w in enumerate(words[row.doc_id]) if (row.doc_id, k) not in covered]
        assert (row.n_words, row.n_removed) == (len(words[row.doc_id]), len(words[row.doc_id]) - len(kept))
        assert SPACE.findall(row.text or "") == kept
        assert row.score == "old" and (row.n_removed or row.text == texts[row.doc_id])
    assert substring_dedup.remove_repeats(empty(documents)).count() == 0


def test_benchmark_passages(spark, documents, texts):
    long = max((t for t in texts.values() if t), key=lambda t: len(set(t.split())))
    items = [("a", " ".join(long.split()[5:25])), ("b", "TWO, three!"), ("c", None), ("d", "!?"), (None, "nowhere to be found"), ("a", " ".join(long.split()[5:25]))]
    table = spark.createDataFrame(items, "item_id string, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    phrases = {}
    for name, text in items:
        words = pattern.findall((text or "").lower())
        for k in range(max(1, len(words) - 9)) if words else ():
            phrases.setdefault(tuple(words[k : k + 10]), set()).add(name)
    for row in decontamination.mark_overlaps(documents, table).collect():
        words = pattern.findall((texts[row.doc_id] or "").lower())
        hits = [(k, p) for p in phrases for k in range(len(words)) if tuple(words[k : k + len(p)]) == p]
        assert row.n_words == len(words)
        assert row.n_hit == len({k + j for k, p in hits for j in range(len(p))})
        assert row.hit_items == sorted({n for _, p in hits for n in phrases[p] if n})
    cut = {r.doc_id: r.text for r in decontamination.remove_overlaps(documents, table).collect()}
    assert cut[94] == "One\t" and cut[95] == "one " and cut[90] is None
    assert decontamination.remove_overlaps(documents, table.where("false")).where("n_hit > 0").count() == 0


def test_shards_are_even_and_numbered(spark):
    # One text makes up a third of all rows.
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, "same").otherwise(F.col("id").cast("string")).alias("text"), (F.col("id") % 7 + 1).alias("size"))
    done = sharding.assign_shards(rows, 8, F.col("text"), F.col("id"), F.col("size")).toPandas()
    sizes = done.groupby("shard")["size"].sum()
    assert len(done) == 3000 and len(sizes) == 8 and sizes.max() - sizes.min() <= 0.02 * sizes.mean()
    for _, own in done.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    assert sharding.assign_shards(rows.where("false"), 8, F.col("text"), F.col("id"), F.col("size")).count() == 0


def test_shard_digests_come_from_the_sharded_texts(spark, documents, tmp_path, monkeypatch):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    assign = sharding.assign_shards
    monkeypatch.setattr(sharding, "assign_shards", lambda *given: assign(*given).withColumn("text", F.lit("lost")))
    found = queries.document_shards(spark, str(tmp_path)).select("size", "text_crc32").distinct().collect()
    assert [tuple(r) for r in found] == [(20, zlib.crc32(b"lost"))]


def test_pieces_equal_the_library(documents, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for row in piece_codec.encode_texts(documents, model).collect():
        want = library.encode(texts[row.doc_id] or "", add_eos=True)
        assert row.ids == want and row.decoded == library.decode(want)


def test_pieces_of_texts_that_look_like_unknown_ones(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    codec = piece_codec.PieceCodec.of(model)
    given = ["\u2047 x", "\u2047", " \u2047 x", "\u2047\u2047  ", "  x", "\u2581x", "\U0001F9FF a", "a" * 3 + "\U00013000b" * 30000]
    rows = piece_codec.encode_texts(spark.createDataFrame(list(enumerate(given)), "i int, text string"), model).collect()
    assert [r.decoded for r in sorted(rows)] == [library.decode(library.encode(t, add_eos=True)) for t in given]
    assert np.frombuffer(codec.encode(given[-1]), dtype=np.int32).tolist() == library.encode(given[-1])


def test_an_encoder_stays_small():
    codec = piece_codec.PieceCodec.of(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    codec.encode("first use builds the matcher")
    tracemalloc.start()
    for number in range(300_000):
        codec.encode(str(number))
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 45_000_000


def test_digest_of_kept_words(spark, tmp_path):
    # Marks that end a line, yet separate no words.
    given = ["a  b \u2028", " \u0085 ", "x\n\u2029", " a\tb ", None, " "]
    spark.createDataFrame(list(enumerate(given)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.repeated_passages(spark, str(tmp_path)).collect()
    want = {i: hashlib.sha256(" ".join(SPACE.findall(t or "")).encode()).hexdigest() for i, t in enumerate(given)}
    assert {r.doc_id: r.kept_sha256 for r in rows} == want


def test_nearest_vectors_equal_a_full_scan(spark):
    r = np.random.default_rng(1)
    rows = [(int(i), [float(x) for x in r.integers(-3, 4, 6)]) for i in range(300)] + [(300, None), (301, [1.0]), (None, [0.0] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = nearest_vectors.top_products(table, table.where("vec_id % 20 = 0"), 5).collect()
    want = []
    for q, v in rows[:300:20]:
        best = sorted((-int(np.dot(v, w)), i) for i, w in rows[:300] if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == want
    raw = spark.createDataFrame([([0.5, -0.01],), ([float("nan"), 1.0],), ([None, 1.0],), (None,)], "v array<float>")
    assert [r.w for r in raw.select(nearest_vectors.whole_numbers(F.col("v"), 64).alias("w")).collect()] == [[32.0, -1.0], None, None, None]


def test_language_models_prefer_the_target(spark):
    rows = [(i, ("abab " if i % 2 else "cdcd ") * 20) for i in range(40)] + [(40, None), (41, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    target = documents.where("doc_id % 2 = 1 and doc_id < 20")
    score = {r.doc_id: r.score for r in language_models.score_texts(documents, target).collect()}
    assert max(score[i] for i in range(1, 40, 2)) < min(score[i] for i in range(0, 40, 2))
    assert score[40] is None and score[41] is None


def test_language_models_tell_words_apart(spark):
    # Made-up texts that differ in one number, or in one Chinese character.
    rows = [(i, ("in 1984 ," if i % 2 else "in 2077 ,") if i < 40 else "\u4e00\u4e8c" if i % 2 else "\u4e20\u4e8c") for i in range(80)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in language_models.score_texts(documents, documents.where("doc_id % 4 = 1")).collect()}
    for first, words in ((0, 3), (40, 2)):
        assert {found[i].n_tokens for i in range(first, first + 40)} == {words}
        assert max(found[i].score for i in range(first + 1, first + 40, 2)) < min(found[i].score for i in range(first, first + 40, 2))


@pytest.mark.parametrize("broadcast_rows", [2_000_000, 0])
def test_language_model_scores_equal_plain_counting(spark, broadcast_rows):
    # Random words made up for the test; the first ones are in most texts, the last ones in few.
    r = random.Random(3)
    texts = {i: [f"w{int(r.paretovariate(0.6))}" for _ in range(r.randint(0, 30))] for i in range(1500)}
    documents = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string").coalesce(2)
    grams = {i: Counter([*w, *zip(w, w[1:])]) for i, w in texts.items()}
    total, near = Counter(), Counter()
    for i, own in grams.items():
        total.update(own)
        near.update(own if i % 3 == 0 else {})
    size = {i: len(" ".join(w)) for i, w in texts.items()}
    share = sum(size[i] for i in range(0, 1500, 3)) / sum(size.values())
    spark.conf.set("spendstream.broadcast.maxRows", str(broadcast_rows))
    try:
        found = language_models.score_texts(documents, documents.where("doc_id % 3 = 0")).collect()
    finally:
        spark.conf.unset("spendstream.broadcast.maxRows")
    assert len(found) == 1500
    for row in found:
        own = grams[row.doc_id]
        losses = [n * np.log((share * (total[g] - n) + 1) / (near[g] - n * (row.doc_id % 3 == 0) + 1)) for g, n in own.items()]
        assert row.n_tokens == len(texts[row.doc_id])
        assert row.score == (pytest.approx(sum(losses) / own.total(), abs=1e-5) if own else None)


def test_classifiers_on_held_out_texts(spark):
    # "vilex" stands for an insult, capitals for junk; both are made up for the test.
    r = random.Random(2)
    say = lambda: " ".join(r.choice(["sun", "rain", "wind", "snow", "hail", "mist"]) for _ in range(30))
    rows = [(i, say() + (" vilex" if i % 4 == 0 else "") if i % 5 else say().upper() + "!!", int(i % 4 == 0 and i % 5 > 0), int(i % 5 > 0)) for i in range(800)] + [(900, None, None, None), (901, "", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, good int")
    known = table.where("doc_id < 400")
    toxic = toxicity.score_toxicity(table, toxicity.train_toxicity(table, known)).where("doc_id >= 400").collect()
    assert all(0 <= row.score <= 1 for row in toxic)
    assert sum((row.score >= 0.5) == (row.toxic == 1) for row in toxic if row.toxic is not None) >= 396
    model = quality.train_quality(table, known.where("good = 1"), known)
    good = quality.score_quality(table, model).where("doc_id >= 400").collect()
    assert sum((row.score >= 0.5) == (row.good == 1) for row in good if row.good is not None) >= 380
    nothing = quality.train_quality(table.where("false"), known.where("false"), known)
    assert quality.score_quality(table, nothing).where("score < 1").count() == 0


def test_quotations_become_threads(spark):
    # A made-up exchange.
    rows = [(1, 0, "Shall we meet?"), (1, 1, "> shall  we meet?\nYes, at noon."), (1, 2, "Other business."), (1, 3, "> > Shall we meet?\n> Yes, at noon.\nFine."), (1, 4, None), (None, 0, "> x\ny"), (2, 0, "> never said\nHello")]
    found = {(r.conv_id, r.turn): (r.text, r.reply_to, r.thread, r.position) for r in quotations.link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()}
    assert found == {
        (1, 0): ("Shall we meet?", None, 0, 1), (1, 1): ("Yes, at noon.", 0, 0, 2), (1, 2): ("Other business.", None, 2, 1),
        (1, 3): ("Fine.", 1, 0, 3), (1, 4): (None, None, 4, 1), (None, 0): ("y", None, None, None), (2, 0): ("Hello", None, 0, 1),
    }
