"""The stages on a small folder of tables that the test writes."""

import random

import pytest

import corpus_pipeline
from panelspark.llm import queries


def test_stages_drop_what_they_should(spark, tmp_path):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices(["ka", "lo", "mi", "ter", "un"], k=3))
    prose = lambda n: " ".join(word() + ("." if i % 8 == 7 else "") for i in range(n))
    clean, item, passage = [prose(120) for _ in range(60)], prose(30), prose(80)
    # "grobnik" is an invented insult.
    toxic = [prose(40).replace(" ", " grobnik ", 4) for _ in range(20)]
    texts = [*clean, *toxic, clean[3], prose(50) + " " + item + " " + prose(50), prose(60) + "\n" + passage, prose(60) + "\n" + passage, None, ""]
    rows = [(i, t, "aa", None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(60 <= i < 80)) for i in range(78)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = queries.table(spark, str(tmp_path), "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        found.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["toxicity"]) == set(range(86)) - set(range(60, 80))
    assert set(kept["near_duplicates"]) == set(kept["toxicity"]) - {80, 85}
    assert len(kept["shared_passages"][83].split()) < 80 and kept["shared_passages"][82] == texts[82]
    assert set(kept["decontamination"]) == set(kept["near_duplicates"]) - {81}
    assert corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count() == len(kept["decontamination"])


def test_a_passage_outlives_its_first_document(spark, tmp_path):
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choices(["ka", "lo", "mi", "ter", "un"], k=3)) for _ in range(n))
    item, passage, body = prose(30), prose(80), prose(900)
    runs = ["z" * 300_000, "." * 300_000, "7" * 300_000, "漢" * 100_000]
    texts = [item + "\n" + passage, prose(60) + "\n" + passage, item + " " + body, body, *runs]
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = queries.table(spark, str(tmp_path), "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {1, 3, 4, 5, 6, 7} and kept[1].endswith(passage) and kept[3] == body
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == set(kept)


def test_no_documents(spark, tmp_path):
    for name, schema in {"documents": "doc_id long, text string", "labels": "doc_id long, toxic int", "benchmark": "item_id long, text string"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("labels", [[], [(0, None), (1, None)], [(900, 1), (901, 0)], [(0, 1), (1, 1)]])
def test_labels_that_teach_nothing_drop_no_document(spark, tmp_path, labels):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(20)], "doc_id long, text string")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 20
