"""The corpus pipeline keeps every text and column that no stage decides against.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, predicted int, target string, source_size int"


def _text(seed: int, n: int = 50) -> str:
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(500)], k=n))


def test_repeated_ids_and_own_columns_survive(spark, scratch):
    copied = _text(1)
    texts = [(3, copied), (5, copied), (5, _text(2)), (None, copied), (3, copied + " more"), (None, _text(3)), (5, _text(4)), (7, None), (8, "")]
    texts += [(i, _text(i)) for i in range(10, 60)] + [(100 + i, _text(100 + i, 49) + " vile") for i in range(40)]
    rows = [(i, t, "en", f"s{n % 2}", len(t or ""), 0.123, n, f"t{n}", -n) for n, (i, t) in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i >= 100)) for i, _ in texts if i is not None and i >= 10]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    whole = {tuple(r) for r in docs.collect()}
    clean = corpus_pipeline.drop_toxic(spark, docs, scratch)
    assert clean.schema == docs.schema and {tuple(r) for r in clean.collect()} <= whole
    kept = corpus_pipeline.keep_one_copy(spark, docs, scratch)
    assert kept.schema == docs.schema
    found = [tuple(r) for r in kept.collect()]
    assert set(found) <= whole
    assert sorted(r[1] or "" for r in found) == sorted(["", ""] + list({t for _, t in texts if t} - {copied + " more"}))

    mixed = corpus_pipeline.mix_sources(spark, kept, scratch)
    assert mixed.columns == docs.columns
    own = {r[7]: r for r in found}
    for r in mixed.collect():
        assert r["text"] and r["text"].strip() in own[r["target"]][1]
        assert tuple(r)[5:] == own[r["target"]][5:] and r["n_chars"] == len(r["text"])

    packed = corpus_pipeline.run(spark, scratch).collect()
    assert packed and all(r["sequence_id"] is not None for r in packed)
