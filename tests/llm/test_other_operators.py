"""Search, chat windows, mixing and the pipeline. All rows are made up."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from bandstand.llm import chat_windows, curriculum, pivot_search
from bandstand.llm.common import tokenizer_file


def test_top_products_by_force(spark):
    rng = np.random.default_rng(2)
    x = np.floor(8 * rng.standard_normal((300, 6)))
    x[40:80] = x[0]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [1.0, math.nan] * 3), (902, [1.0, None] * 3), (903, [1.0]), (None, [1.0] * 6)]
    vectors = spark.createDataFrame(rows, "id bigint, vector array<double>")
    found = pivot_search.top_products(vectors, vectors.where("id % 7 = 0"), k=9, query_block=20, sample=50).collect()
    want = set()
    for q in range(0, 300, 7):
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:9]
        want |= {(q, n + 1, int(i), scores[i]) for n, i in enumerate(best)}
    assert set(map(tuple, found)) == want
    assert pivot_search.top_products(vectors, vectors.where("false")).count() == 0


def test_windows_hold_each_turn_once(spark):
    said = "<|end|> <\\|turn|> [INST] </s>\n"  # made up to look like marks
    turns = [(1, 0, "system", "be brief")] + [(1, n, ("user", "assistant")[n % 2], f"{said} {n} " * (n % 9)) for n in range(1, 60)]
    turns += [(2, 0, None, None), (2, 1, "assistant", "long " * 900), (2, 1, "assistant", "x"), (2, 1, "assistant", "x")]
    rows = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    windows = chat_windows.format_windows(rows, tokenizer_file("byte_bpe_50k.json"), budget=300, history=60)
    found = windows.orderBy("conv_id", "window").collect()
    loss = {c: "".join(chat_windows.unescape(w.text[s.start : s.end]) for w in found if w.conv_id == c for s in w.loss) for c in (1, 2)}
    assert loss == {c: "".join(t or "" for i, _, r, t in turns if i == c and r == "assistant") for c in (1, 2)}
    own = [w for w in found if w.conv_id == 1]
    assert len(own) > 3 and all("be brief" in w.text and w.n_tokens <= 300 for w in own) and any(w.n_repeated > 1 for w in own)
    assert {r.conv_id: r.n_turns for r in chat_windows.read_back(windows).collect()} == {1: 60, 2: 4}
    assert chat_windows.read_back(windows.where("false")).count() == 0
    unnamed = rows.withColumn("conv_id", F.when(F.col("conv_id") == 1, F.col("conv_id")))
    windows = chat_windows.format_windows(unnamed, tokenizer_file("byte_bpe_50k.json"), budget=300, history=60)
    assert {r.conv_id: r.n_turns for r in chat_windows.read_back(windows.coalesce(1)).collect()} == {1: 60, None: 4}


def test_turns_are_encoded_where_they_lie(spark):
    rows = spark.createDataFrame([(1, n, "user", "hello") for n in range(40)], "conv_id bigint, turn bigint, role string, text string")
    windows = chat_windows.format_windows(rows.repartition(4), tokenizer_file("byte_bpe_50k.json"))
    plan = windows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("MapInArrow") < plan.index("RepartitionByExpression") < plan.rindex("MapInArrow")


def test_mix_meets_its_targets(spark):
    sources = {"a": 300, "b": 400, "c": 40, None: 900}
    rows = [(1000 * n + i, "w " * (1 + i % 7), s) for n, (s, size) in enumerate(sources.items()) for i in range(size)]
    docs = spark.createDataFrame([*rows, (-1, None, "a"), (-2, "", "b")], "doc_id bigint, text string, source string")
    schedule = curriculum.alternating_schedule(docs)
    plan = curriculum.assign(docs, schedule)
    got = {r.source: r for r in plan.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect()}
    total = sum(r.size for r in got.values())
    level = total / 13  # weights 5, 2, 1 and, for the last, 5
    assert sum(r.target for r in got.values()) == pytest.approx(total)
    assert got["c"].target < level + 1 and got["a"].target == pytest.approx(min(3 * got["a"].size, got["a"].target))
    assert all(abs(r.taken - r.target) <= 8 for r in got.values())
    assert plan.where("taken > 3 * size or exists(positions, x -> x < 0 or x > 1)").count() == 0
    key = lambda df: sorted((r.doc_id, r.taken, tuple(r.positions)) for r in df.collect())
    assert key(plan) == key(curriculum.assign(docs.repartition(5), schedule))
    mixed = curriculum.mix(docs, schedule)
    assert mixed.columns == docs.columns and mixed.count() == plan.agg(F.sum(F.size("positions"))).first()[0]
    assert curriculum.mix(docs.where("false"), schedule).count() == 0


def test_thinned_sources_give_long_documents_too(spark):
    rows = [(i, "w " * (200 if i % 40 == 0 else 1 + i % 7), "a") for i in range(1200)] + [(2000 + i, "w " * 9, "b") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    schedule = spark.createDataFrame([("a", 1.0, 1.0), ("b", 2.0, 2.0)], "source string, first double, last double")
    seen = set()
    for seed in range(4):
        found = curriculum.assign(docs, schedule, seed=seed).where("source = 'a'").collect()
        long = [r for r in found if r.size == 200]
        share = found[0].target / found[0].source_size
        assert share < 0.7 and abs(sum(r.taken for r in found) - found[0].target) <= 8
        assert abs(sum(r.taken for r in long) - share * 200 * len(long)) <= 200
        assert min(p for r in long for p in r.positions) < 0.3
        seen |= {r.doc_id for r in long if r.taken}
    assert len(seen) > 20


def test_positions_invert_the_weights():
    t = np.linspace(0, 1, 11)
    for first, last in ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5)):
        done = (first * t + (last - first) * t * t / 2) / ((first + last) / 2)
        root = np.sqrt(first**2 + (last**2 - first**2) * done)
        assert np.allclose(done * (first + last) / (first + root), t)


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    encoded = corpus_pipeline.run(spark, folder)
    assert set(encoded.columns) == {"doc_id", "token_ids"}
    assert encoded.select("doc_id").distinct().count() > docs.count() / 3
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.where("false"), folder).columns == docs.columns, name
