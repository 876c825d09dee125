from __future__ import annotations

import importlib.util
from pathlib import Path

from corpus_rows import words

ROOT = Path(__file__).resolve().parents[2]
SPEC = importlib.util.spec_from_file_location("corpus_pipeline", ROOT / "corpus_pipeline.py")
pipeline = importlib.util.module_from_spec(SPEC)
SPEC.loader.exec_module(pipeline)


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    item = " ".join(words(99999, 40))
    good = [(i, " ".join(words(i, 120)), f"s{i % 4}") for i in range(300)]
    bad = [(1000 + i, "$$$ ".join(words(2000 + i, 60)), "s1") for i in range(120)]
    copy, leaked = (2000, good[7][1] + " tail", "s2"), (2001, " ".join(words(77, 60)) + " " + item, "s3")
    columns = "doc_id long, text string, source string"
    docs = spark.createDataFrame([*good, *bad, copy, leaked], columns)
    labels = [(i, int(i < 1000)) for i, _, _ in good + bad]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == ["doc_id", "text", "source"]
        kept[name] = {r.doc_id for r in docs.collect()}
    clean = {i for i, _, _ in good}
    assert len(clean - kept["quality"]) <= 6 and len([i for i in kept["quality"] if 1000 <= i < 2000]) <= 6
    assert kept["quality"] - kept["near copies"] == {2000}
    assert kept["near copies"] - kept["benchmark"] == {2001}
    assert pipeline.run(spark, str(tmp_path)).count() == docs.count()


def test_odd_rows_and_clashing_columns(spark, tmp_path):
    """Texts without an id are judged on their own; columns named like those of the operators keep their values."""
    item = " ".join(words(99999, 40))
    texts = {i: " ".join(words(i, 120)) for i in range(60)}
    rows = [*texts.items(), (None, texts[3] + " tail"), (None, " ".join(words(500, 90))), (None, " ".join(words(501, 60)) + " " + item),
            (4, texts[4]), (70, None), (71, "")]
    more = ["score", "size", "turn", "gone", "taken", "repeats", "other_3"]
    columns = "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in more)
    table = [(i, t, None if n % 5 == 0 else "s", *(f"{c} {n}" for c in more)) for n, (i, t) in enumerate(rows)]
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(table, columns)
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == ["doc_id", "text", "source", *more]
        got = [tuple(r) for r in docs.collect()]
        assert set(got) <= set(table)
        if name == "quality":
            assert sorted(map(str, got)) == sorted(map(str, table))  # without labels nothing is rejected
        if name == "near copies":
            assert sorted(map(str, got)) == sorted(str(r) for r in table if r[1] != texts[3] + " tail")
        if name == "benchmark":
            assert sorted(map(str, got)) == sorted(str(r) for r in table if r[1] != texts[3] + " tail" and item not in (r[1] or ""))
    assert pipeline.write_tokens(spark, docs, str(tmp_path)).count() == docs.count()


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
