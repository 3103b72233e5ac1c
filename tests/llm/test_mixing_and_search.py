"""Budgets and mixes, exact search, and the whole pipeline."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm.inner_products import top_inner_products
from ledgerlake.llm.mixing import leaf_budgets, mix_sources


def test_shortages_go_to_siblings_first(spark):
    supply = spark.createDataFrame([("a", "x", 10), ("a", "y", 100), ("b", "z", 100)], "d string, s string, tokens bigint")
    got = {r.s: r.budget for r in leaf_budgets(supply, ["d", "s"], {}, 100, 1).collect()}
    assert got == pytest.approx({"x": 10, "y": 40, "z": 50})
    got = {r.s: r.budget for r in leaf_budgets(supply, ["d", "s"], {"b": 3.0, "a/y": 0.0}, 200, 2).collect()}
    assert got == pytest.approx({"x": 20, "y": 0, "z": 180})


def test_leaves_give_whole_epochs_and_a_prefix(spark):
    rows = [(i, "a b c", "big" if i % 4 else "small") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mix_sources(docs, {"source": "source"}, {}, budget=900, epochs=3, seed=4)
    tokens = {r.source: r.n * 3 for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert tokens == {"big": 450, "small": 450}
    assert mixed.where("source = 'small'").groupBy("epoch").count().orderBy("epoch").collect() == [(0, 100), (1, 50)]
    assert sorted(mixed.collect()) == sorted(mix_sources(docs.repartition(7), {"source": "source"}, {}, 900, 3, 4).collect())


def test_odd_documents_are_mixed(odd_documents, no_documents):
    levels = {"lang": "lang", "source": "source"}
    mixed = mix_sources(odd_documents, levels, {}, epochs=1, epoch="round")
    assert mixed.columns == [*odd_documents.columns, "round"]
    assert mixed.where("text is not null").count() >= odd_documents.where("text rlike '[^ ]'").count() - 2
    assert mix_sources(no_documents, levels, {}, epoch="round").count() == 0


def test_names_with_slashes_and_rows_without_ids(spark):
    """Leaves whose joined names agree stay apart, and rows that share an id are taken one by one."""
    levels = {"domain": "domain", "source": "source"}
    rows = [(i, f"w{i} x", *(("a/b", "c") if i % 2 else ("a", "b/c"))) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, domain string, source string")
    whole = mix_sources(docs, levels, {}, epochs=1).collect()
    assert sorted(r.doc_id for r in whole) == list(range(100))
    for doc_id in (None, 7):
        alike = docs.withColumn("doc_id", F.lit(doc_id).cast("bigint"))
        tokens = 2 * mix_sources(alike, levels, {}, budget=60.0, epochs=1).count()
        assert 60 <= tokens < 60 + 2 * 2


@pytest.mark.parametrize("scale", [1.0, 40.0])
def test_search_equals_brute_force(spark, monkeypatch, scale):
    """Small buckets, lengths far apart, ties, a zero vector, and rows that take no part."""
    for name, size in {"BUCKET": 50, "RUN": 3, "BLOCK": 8}.items():
        monkeypatch.setattr(f"ledgerlake.llm.inner_products.{name}", size)
    rng = np.random.default_rng(7)
    x = rng.normal(size=(500, 6)) * rng.lognormal(0, 1, (500, 1)) * scale
    x[10:40], x[41] = x[9], 0
    rows = [(i, [float(v) for v in own], 1) for i, own in enumerate(x)]
    rows += [(900, None, 1), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (902, [float("inf")] * 6, 1), (903, [float("nan")] * 6, 1), (None, [1.0] * 6, 1), (904, [1.0], 1), rows[3]]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, score int")
    whole, ids = np.floor(64 * x).astype(int), np.arange(500)
    expected = []
    for q in range(0, 500, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:20]
        expected += [(q, n + 1, i, scores[i]) for n, i in enumerate(order)]
    got = top_inner_products(vectors, F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert top_inner_products(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_pipeline_stages_keep_the_columns_of_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    assert 0 < corpus_pipeline.run(spark, folder).count() <= 2 * before
