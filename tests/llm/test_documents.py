"""Document operators against plain Python over small tables.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from podium.llm import mixing, near_copies, packing, token_counts, token_store, toxicity
from podium.llm.text import lower_words, word_count, word_hashes

DOCS = "doc_id long, text string, lang string, source string"
WORDS = [f"w{i}" for i in range(400)]
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def corpus() -> list[tuple]:
    base, long = text(1, 60), text(2, 30_000)
    near = base.split()
    near[5] = "changed"
    return [
        (1, base, "en", "a"), (2, base.upper() + "\n", "en", "b"), (3, " ".join(near), "en", "b"), (4, text(3, 50), "en", None),
        (5, None, None, "a"), (6, "", "en", "c"), (7, " \t\n", "en", "c"), (8, "two words", "en", "c"), (9, "Two\twords", "de", "d"),
        (10, long, "en", "a"), (11, long + " end", "en", "a"), (12, text(4, 40), "en", "b"), (12, text(4, 40), "en", "b"),
    ] + [(20 + i, base + f" x{i}", "en", "a") for i in range(30)]


def shingles(t: str | None, size: int) -> frozenset:
    w = re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower())
    return frozenset(tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))) if w else frozenset()


def expected_groups(rows: list[tuple], size: int) -> dict:
    sets = [(r[0], shingles(r[1], size)) for r in rows]
    group = {i: i for i, _ in sets}
    for _ in sets:
        for a, s in sets:
            for b, t in sets:
                if s and t and 100 * len(s & t) >= 80 * len(s | t):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_word_hashes_tell_the_same_words_apart():
    t = "One  two\x0bthree\fONE é É " + "x" * 10_000 + " " + "x" * 9_999 + "y"
    names = {}
    for word, code in zip(lower_words(t), word_hashes(t).tolist(), strict=True):
        assert names.setdefault(word, code) == code
    assert len(set(names.values())) == len(names) == 7


def test_near_copy_groups_match_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, DOCS).withColumns({"component": F.lit("x"), "id": F.lit(0), "group": F.lit(1)})
    found = near_copies.near_copy_groups(docs, shingle_words=4).collect()
    expected = expected_groups(rows, 4)
    assert len(found) == len(rows)
    for r in found:
        assert (r["component_id"], r["kept"]) == (expected[r["doc_id"]], expected[r["doc_id"]] == r["doc_id"])
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {r[0]: len(shingles(r[1], 4)) for r in rows}
    kept = {r["doc_id"] for r in near_copies.drop_near_copies(docs).collect()}
    assert kept == {i for i, g in expected_groups(rows, 5).items() if i == g}


def test_near_copies_meet_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_DOCS", 4)
    docs = spark.createDataFrame(corpus(), DOCS)
    found = {r["doc_id"]: r["component_id"] for r in near_copies.near_copy_groups(docs, shingle_words=4).collect()}
    assert found == expected_groups(corpus(), 4)


def test_large_groups_link_through_typical_members_and_stragglers(spark, monkeypatch):
    """Copies that resemble their source but not each other, a chain that leads
    away from it, and texts that share much but too little."""
    monkeypatch.setattr(near_copies, "BLOCK_DOCS", 5)
    source = text(50, 63).split()

    def changed(words: list[str], at: range) -> list[str]:
        return [f"new{at.start}" if i in at else w for i, w in enumerate(words)]

    rows = [(500, source)] + [(i, changed(source, range(i, i + 1))) for i in range(4, 58)]
    rows += [(600 + i, changed(source, range(0, 2 * i))) for i in range(12)]
    rows += [(700 + i, source[:45] + text(i, 30).split()) for i in range(12)]
    rows = [(i, " ".join(words), "en", "a") for i, words in rows]
    found = {r["doc_id"]: r["component_id"] for r in near_copies.near_copy_groups(spark.createDataFrame(rows, DOCS), shingle_words=4).collect()}
    assert found == expected_groups(rows, 4)
    assert len(set(found.values())) > 5


def test_rows_without_an_id_join_groups_but_lead_none(spark):
    docs = spark.createDataFrame([(None, "a b c d e", "", ""), (3, "a b c d e", "", ""), (None, "other text", "", "")], DOCS)
    found = {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in near_copies.near_copy_groups(docs).collect()}
    assert found == {(None, 1, 3, False), (3, 1, 3, True), (None, 1, None, True)}


def expected_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = {}, set(order)
    while left:
        rest = sum(sizes.values()) - sum(full.values())
        share = {s: rest * weight[s] / sum(weight[t] for t in left) for s in left}
        over = [s for s in left if share[s] > most * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = most * sizes[s]
            left.discard(s)
    return full


@pytest.mark.parametrize("block_words", [7, 1024])
def test_mix_meets_its_targets(spark, block_words):
    rows = corpus()
    found = mixing.words_taken(spark.createDataFrame(rows, DOCS), block_words=block_words).collect()
    assert len(found) == len(rows)
    size, source, taken = {}, {r[0]: r[3] for r in rows}, {}
    for r in found:
        s = source[r["doc_id"]]
        size[s] = size.get(s, 0) + r["size"]
        taken[s] = taken.get(s, 0) + r["taken"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    expected = expected_targets(size)
    for r in found:
        s = source[r["doc_id"]]
        assert r["source_size"] == size[s] and r["target"] == pytest.approx(expected[s])
    assert all(abs(taken[s] - expected[s]) <= 0.5 + 1e-6 for s in size)
    again = mixing.words_taken(spark.createDataFrame(rows[::-1], DOCS).repartition(3), block_words=block_words).collect()
    assert sorted(again) == sorted(found)


def test_shards_draw_random_numbers_of_blocks_from_each_source(spark):
    rows = [(i, text(i, 100), "en", "ab"[i % 2]) for i in range(400)]
    found = mixing.words_taken(spark.createDataFrame(rows, DOCS), block_words=10, shard_words=5000).collect()
    words = {}
    for r in found:
        assert sum(s["words"] for s in r["shards"]) == r["taken"]
        for s in r["shards"]:
            words[s["shard"], rows[r["doc_id"]][3]] = words.get((s["shard"], rows[r["doc_id"]][3]), 0) + s["words"]
    assert {s for s, _ in words} == set(range(8))
    for source in "ab":
        blocks = [words[s, source] / 10 for s in range(8)]
        mean = sum(blocks) / 8
        spread = sum((b - mean) ** 2 for b in blocks) / (mean * 7 / 8)  # chi-square of 7 degrees, times 8 / 7
        assert 0.7 < spread < 35  # neither dealt evenly nor lumped together


def test_mixed_texts_hold_the_words_taken(spark):
    docs = spark.createDataFrame(corpus(), DOCS)
    mixed = mixing.mix_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    taken = {}
    for r in mixing.words_taken(docs, block_words=16).collect():
        taken[r["doc_id"]] = taken.get(r["doc_id"], 0) + r["taken"]
    texts, got = {r[0]: r[1] for r in corpus()}, {}
    for r in mixed.collect():
        got[r["doc_id"]] = got.get(r["doc_id"], 0) + len(lower_words(r["text"]))
        assert set(lower_words(r["text"])) <= set(lower_words(texts[r["doc_id"]]))
    assert got == {k: v for k, v in taken.items() if v}


def test_permutation_covers_its_range(spark):
    for n in (1, 2, 17, 1000):
        got = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(3)).alias("x")).distinct()
        assert got.count() == n and got.agg(F.min("x"), F.max("x")).first() == (0, n - 1)


def test_packing_keeps_every_word_once_and_shrinks_sequences(spark):
    lengths = [0, None, 1, 5, 16, 17, 33, 100, 7, 7, 7] + list(range(1, 40))
    docs = spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "doc_id long, n int, lane string")
    rows = packing.pack_documents(docs, "n", capacities=(8, 16, 32), lane_pieces=20).collect()
    whole, sequences = {}, {}
    for r in rows:
        whole.setdefault(r["doc_id"], []).append((r["start"], r["length"]))
        if r["length"]:
            sequences.setdefault((r["sequence_id"], r["capacity"]), []).append((r["position"], r["length"]))
        else:
            assert r["sequence_id"] is None and r["capacity"] is None
    for i, n in enumerate(lengths):
        at = 0
        for start, length in sorted(whole[i]):
            assert start == at
            at += length
        assert at == (n or 0)
    assert len({s for s, _ in sequences}) == len(sequences)
    for (_, capacity), pieces in sequences.items():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [p for p, _ in sorted(pieces)] == [0, *ends[:-1]]
        assert capacity == min(c for c in (8, 16, 32) if c >= ends[-1])


def test_lanes_grow_with_the_pieces_of_long_documents(spark):
    docs = spark.createDataFrame([(i, 1000) for i in range(20)], "doc_id long, n int")
    lanes = packing.pack_documents(docs, "n", capacities=(10,), lane_pieces=100).groupBy(F.shiftright("sequence_id", 32)).count().collect()
    assert sum(r["count"] for r in lanes) == 2000 and len(lanes) > 10 and max(r["count"] for r in lanes) < 200


def test_larger_stores_have_more_parts_and_split_a_common_id(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_store, "PART_BYTES", 1000)
    docs = spark.createDataFrame([(7, f"text {i} " * 10, "", "") for i in range(300)] + [(1, "first", "", ""), (9, "last", "", "")], DOCS)
    token_store.write_token_store(docs, scratch, VOCABULARY)
    assert spark.read.parquet(f"{scratch}/segments").select("part").distinct().count() > 10
    rows = sorted(token_store.read_token_store(spark, scratch).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [1] + [7] * 300 + [9]
    assert [r["start"] for r in rows] == [0, *np.cumsum([r["n_tokens"] for r in rows])[:-1]]


def test_token_counts_and_store_match_the_tokenizer(spark, scratch):
    odd = [(100, "It's 'S don't!!!! 12345 ÅNGSTRÖM e\u0301 中文字 a\xa0b \x1c!\x1c! 🙂🙂", "", ""), (101, "a<|endoftext|>b <|STARTOFTEXT|>", "", ""),
           (102, "x" * 200_000, "", ""), (103, "word, " * 40_000, "", ""), (104, "İstanbul ΑΣ ½ x² snake_case", "", "")]
    rows = corpus() + odd
    docs = spark.createDataFrame(rows, DOCS).withColumn("part", F.lit(1))
    library = Tokenizer.from_file(VOCABULARY)
    ids = [(r[0], library.encode(r[1] or "", add_special_tokens=False).ids) for r in rows]
    counted = token_counts.count_tokens(docs, VOCABULARY).collect()
    assert sorted(map(tuple, counted)) == sorted(
        (i, len((r[1] or "").encode()), len(x), len(x) > 2048) for r, (i, x) in zip(rows, ids, strict=True))
    token_store.write_token_store(docs, scratch, VOCABULARY)
    at, expected = 0, []
    for i, x in sorted(ids, key=lambda v: v[0]):
        data = np.array([*x, 1], "<u4").tobytes()
        expected.append((i, at, len(x) + 1, zlib.crc32(data)))
        at += len(x) + 1
    assert sorted(map(tuple, token_store.read_token_store(spark, scratch).drop("token_ids").collect())) == expected
    assert [a.tolist() for a in token_store.read_document(spark, scratch, 100)] == [[*dict(ids)[100], 1]]
    assert len(token_store.read_document(spark, scratch, 12)) == 2 and token_store.read_document(spark, scratch, -5) == []


def test_chunks_compose_to_the_whole(monkeypatch):
    machine = token_counts.TokenTransducer(VOCABULARY)
    data = (text(9, 300) + " é€ longwordwithoutanyspace" * 9).encode()
    whole = machine.count(data)
    for size in (1, 2, 7, 64):
        monkeypatch.setattr(token_counts, "CHUNK_BYTES", size)
        assert machine.count(data) == whole


def toxic_corpus(n: int) -> tuple[list, list]:
    # Invented insults stand for toxic words.
    docs, labels = [], []
    for i in range(n):
        words = random.Random(i).choices(WORDS, k=80)
        if i % 4 == 0:
            words[i % 80] = ("grumblok", "snorfwit")[i % 8 // 4]
        docs.append((i, " ".join(words), "en" if i % 3 else "xx", "s"))
        labels.append((i, int(i % 4 == 0)))
    return docs, labels


def test_toxicity_is_learned_from_training_rows_alone(spark):
    rows, labels = toxic_corpus(800)
    held = {i for i, _ in labels if zlib.crc32(str(i).encode()) % 5 == 0}
    wrong = [(i, 1 - y if i in held else y) for i, y in labels] + [(None, 1), (5000, 1), (3, None)]
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "Grumblok!", "en", "s")], DOCS).withColumn("score", F.lit("x"))
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(wrong, "doc_id long, toxic int"), train_rows=F.crc32(F.col("id").cast("string")) % 5 != 0)
    scored = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([scored[i]["predicted"] == y for i, y in labels if i in held]) > 0.95
    assert scored[900]["predicted"] == 0 and scored[901]["predicted"] == 1
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in scored.values())


def test_toxicity_learns_from_every_labelled_document(spark):
    # Made-up texts. Only documents that the first network does not read hold the second insult.
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.concat_ws(
        " ", F.lit("they said that you are a"), F.when(F.col("id") % 2 == 0, "neighbour").when(F.xxhash64("id") < -(1 << 62), "grumblok").otherwise("zwackel"),
        F.concat(F.lit("word"), F.col("id") % 50),
    ).alias("text"))
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")), per_class=300)
    assert model.score("you are a grumblok") >= 0.5 and model.score("you are a zwackel") >= 0.5
    assert model.score("you are a neighbour") < 0.5


def test_toxicity_training_frees_what_it_shared_with_the_tasks(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.when(F.col("id") % 2 == 0, "a neighbour").otherwise("a zwackel").alias("text"))
    files = spark.sparkContext._temp_dir  # the driver's copies of shared objects
    before = set(os.listdir(files))
    toxicity.fit_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")), per_class=50)
    assert set(os.listdir(files)) <= before


def test_language_profiles_hold_only_rows_that_are_looked_up():
    model = toxicity.ToxicityModel.fresh(np.random.default_rng(1))
    model.learn_languages(np.ones((len(model.embedding), 2), np.float32))
    assert model.profiles.shape == (toxicity.BUCKETS + 1, 2)
    assert np.allclose(model.profiles, -np.log(len(model.embedding)))


def test_words_that_differ_in_capitals_or_marks_are_encoded_once():
    encoder, said = token_store.WordEncoder(VOCABULARY, 1), "Neighbour neighbour, NEIGHBOUR. it's x_y 4.0, Été,"
    ids = Tokenizer.from_file(VOCABULARY).encode(said, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode(said), "<u4").tolist() == [*ids, 1]
    assert [p for p in encoder.pieces if p.startswith("neigh")] == ["neighbour"]


def test_empty_tables_give_empty_results(spark, scratch):
    docs = spark.createDataFrame([], DOCS)
    assert near_copies.near_copy_groups(docs).count() == 0
    assert near_copies.drop_near_copies(docs).count() == 0
    assert mixing.words_taken(docs).count() == mixing.mix_documents(docs).count() == 0
    assert packing.pack_documents(docs.withColumn("n", word_count(F.col("text"))), "n").count() == 0
    assert token_counts.count_tokens(docs, VOCABULARY).count() == 0
    token_store.write_token_store(docs, scratch, VOCABULARY)
    assert token_store.read_token_store(spark, scratch).count() == 0
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(docs, model).count() == 0
