"""The stages' decisions on a small corpus made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, scratch):
    rng = random.Random(5)

    def prose(n):
        return " ".join(rng.choice(["the", "of", "and", f"word{rng.randint(0, 9999)}", f"é{rng.randint(0, 999)}"]) for _ in range(n))

    item, shared = prose(30), prose(80)
    clean = [prose(200) for _ in range(6)]
    texts = [*clean, clean[2] + " more", "too short", None, f"{prose(100)} {item} {prose(90)}", f"{shared} {prose(150)}", f"{prose(150)} {shared}"]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    # Repeated rows, and an id that another text has too.
    rows += [rows[0], rows[0], rows[6], (9, clean[4], "en", "web", len(clean[4]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        found = docs.collect()
        left[name] = {r.doc_id: r.text for r in found}
        if name == "near_duplicates":
            assert sorted(r.text for r in found) == sorted(texts[i] for i in (0, 1, 2, 3, 4, 5, 9, 10, 11))
    assert sorted(left["quality_rules"]) == [0, 1, 2, 3, 4, 5, 6, 9, 10, 11]
    assert sorted(left["near_duplicates"]) == [0, 1, 2, 3, 4, 5, 9, 10, 11]
    assert {i: left["repeated_strings"][i] for i in range(6)} == dict(enumerate(clean))
    assert shared[60:-60] not in left["repeated_strings"][11]
    assert shared in left["repeated_strings"][10]
    assert sorted(left["benchmark_passages"]) == [0, 1, 2, 3, 4, 5, 10, 11]
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(left["benchmark_passages"])


def test_near_duplicates_leave_other_columns_alone(spark):
    text = " ".join(f"word{i}" for i in range(30))
    rows = [(1, text, 7, "a"), (1, text, 7, "a"), (2, text, 8, "b"), (3, "another text", 9, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key int, id string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[3]]
    assert corpus_pipeline.keep_one_of_each(spark, docs.limit(0), "").count() == 0
