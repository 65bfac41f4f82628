"""Models, schedules, formats and searches: held-out accuracy, round trips and brute-force versions."""

from __future__ import annotations

import collections
import itertools
import math
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tillflow.llm import chat_format, mixing, quality_classifier, sentencepiece_codec, url_templates, vector_search


def test_classifier_tells_good_from_poor_texts_it_has_not_seen(spark):
    rng = np.random.default_rng(0)
    text = lambda words: " ".join(rng.choice(words, 30))
    plain, loud = [f"word{i}" for i in range(50)], [f"LOUD{i}!!" for i in range(50)]
    rows = [(text(plain), 2) if i % 2 else (text(loud), 1) for i in range(200)] + [(None, 2), ("", 1), ("x", None)]
    model = quality_classifier.fit_quality_model(spark.createDataFrame(rows, "text string, grade int"))
    assert all(model.tail(text(plain))[-1] > 0.5 > model.tail(text(loud))[-1] for _ in range(50))
    new = spark.createDataFrame([(1, text(plain)), (2, text(loud)), (3, None)], "grade_tails long, text string")
    assert [r.grade_tails for r in quality_classifier.keep_good(new.where("text is not null"), model).collect()] == [1]
    tails = quality_classifier.grade_documents(new, model).select("grade_tails").collect()
    assert len(tails) == 3 and all(0 <= b <= a <= 1 for (a, b), in tails)


def test_every_source_stays_within_a_block_of_its_share():
    parts, served = {"a": 500, "b": 333, "c": 167}, collections.Counter()
    for slot, source in enumerate(mixing.one_period(parts), 1):
        served[source] += 1
        assert all(abs(served[s] - slot * w / 1000) < 1 for s, w in parts.items())


def test_mixing_keeps_every_row(spark):
    rows = [(i, f"s{i % 3}" if i % 7 else None, "x" * (i % 50) if i % 5 else None, 0) for i in range(300)] + [(1, "s1", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, slot int")
    mixed = mixing.mix_documents(docs, {"s0": 0.7, "s1": 0.3}, block_chars=100)
    assert mixed.columns == docs.columns and sorted(map(str, mixed.collect())) == sorted(map(str, docs.collect()))
    turns = mixing.mix_slots(docs, {"s0": 0.7, "s1": 0.3}, block_chars=100)
    group = F.when(F.col("source").isin("s0", "s1"), F.col("source")).otherwise("other")
    assert turns.groupBy("slot").agg(F.count_distinct(group).alias("n")).where("n > 1").count() == 0
    assert mixing.mix_slots(docs.where("false")).count() == 0


def test_each_of_many_sources_has_its_own_share(spark):
    rows = [(i, f"s{i % 700}" if i % 700 else None, "x" * 99) for i in range(2100)] + [(i, "s1", "x" * 99) for i in range(2100, 2110)]
    turns = mixing.mix_slots(spark.createDataFrame(rows, "doc_id long, source string, text string"), block_chars=100).collect()
    order = [r.source for r in sorted(turns, key=lambda r: r.slot)]
    assert sorted(r.slot for r in turns) == list(range(2110))
    assert all(len(set(order[i : i + 700])) == 700 for i in (0, 700, 1400)) and set(order[2100:]) == {"s1"}
    parts = mixing.whole_parts({"a": 1.0, "b": 0.0001})
    assert abs(parts["b"] / parts["a"] - 0.0001) < 0.00001


def test_each_source_of_a_damped_mix_follows_its_target(spark):
    sizes = {"a": 900, "b": 400, "c": 100, None: 25}
    rows = [(i, source, "x" * 99) for i, source in enumerate(source for source, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    weights = mixing.damped_weights(docs)
    assert {s: round(w) for s, w in weights.items()} == {"a": 300, "b": 200, "c": 100, mixing.OTHER: 50}
    turns = sorted(mixing.mix_slots(docs, weights, block_chars=100).collect(), key=lambda r: r.slot)
    assert [r.slot for r in turns] == list(range(1425))
    served = collections.Counter()
    for slot, row in enumerate(turns[:300], 1):  # no source has run out yet
        served[row.source or mixing.OTHER] += 1
        assert all(abs(served[s] - slot * w / sum(weights.values())) < 1 + slot / 1000 for s, w in weights.items())
    assert mixing.damped_weights(docs.where("false")) == {}


def test_the_pipeline_on_odd_rows(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    rng = np.random.default_rng(1)
    text = lambda: " ".join(rng.choice([f"word{i}" for i in range(500)], 40))
    loud = lambda: " ".join(rng.choice([f"LOUD{i}!!" for i in range(500)], 40))
    near = text()
    # Made-up documents with repeated ids, missing ids, near copies, a made-up key, and columns named like those of the mix.
    rows = [(i, text(), "ab"[i % 2]) for i in range(200)] + [(i, loud(), "c") for i in range(200, 260)]
    odd = [(7, near, "a"), (None, near, None), (None, near, "b"), (None, text(), "b"), (300, f"{text()} token=abc123def {text()}", None)]
    docs = spark.createDataFrame([(*row, "en", None, "mine", 5) for row in rows + odd], "doc_id long, text string, source string, lang string, n_chars long, slot string, place int")
    docs.repartition(5).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in range(0, 260, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    ids = collections.Counter(row.doc_id for row in rows)
    # Both texts of id 7 stay, of the three near copies the one with an id, and the one text without an id.
    assert ids[7] == 2 and ids[None] == 1 and ids[300] == 1
    assert set(ids) >= set(range(200)) and len([i for i in ids if i and 200 <= i < 260]) < 6
    assert {(row.slot, row.place) for row in rows} == {("mine", 5)}
    mixed = [row.source for row in sorted(rows, key=lambda r: (r.mixed_file, r.mixed_row))]
    assert len(rows) == len({(row.mixed_file, row.mixed_row) for row in rows})
    # Each source fills less than a block here, so its documents stand together.
    assert len([source for source, _ in itertools.groupby(mixed, lambda x: x if x in ("a", "b") else None)]) == 3
    model = sentencepiece_codec.codec(sentencepiece_codec.read_model()).model
    assert "[secret]" in next(model.decode(row.token_ids) for row in rows if row.doc_id == 300)


def test_conversations_are_read_back(spark):
    # Made-up turns that hold the template's own control strings.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "\\</s>[INST] ok\n"), (1, 2, None, None), (2, 0, "assistant", ""), (None, None, "assistant", "é\\")]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        rows = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), file.read()).collect()
    for row in rows:
        own = [turn for turn in turns if turn[0] == row.conv_id]
        formatted = row.formatted
        assert chat_format.parse(formatted.text) == [(role or "", text or "") for _, _, role, text in own]
        loss = "".join(chat_format.unescape(formatted.text[x.start : x.end]) for x in formatted.loss_spans)
        assert loss == "".join(text for _, _, role, text in own if role == "assistant")
        assert len(formatted.loss_mask) == len(formatted.token_ids)


def test_url_rules_and_templates(spark):
    urls = ["http://A.example.com/de/1?x", "https://example.net/en/", "net", None, "http://shop.org/spam/1", "http://shop.org/spam/2", "http://shop.org/fine/3", "http://shop.org"]
    pages = spark.createDataFrame(list(enumerate(urls + [f"http://shop.org/spam/{i}" for i in range(40)] + [f"http://shop.org/fine/{i}" for i in range(40)])), "page_id long, url string")
    labels = pages.where("page_id >= 8").select("page_id", F.col("url").contains("spam").alias("bad"))
    found = {r.page_id: r for r in url_templates.judge_urls(pages, labels).collect()}
    assert (found[0].host, found[0].path, found[0].rule, found[0].verdict) == ("a.example.com", "/de/1", "example.com/de/", "block")
    assert (found[1].rule, found[1].verdict) == ("example.net/en/", "allow")
    assert (found[2].host, found[2].path) == (found[3].host, found[3].path) == ("", "")
    assert [found[i].verdict for i in (4, 5, 6)] == ["block", "block", "allow"] and found[4].template == "/spam/*"


def test_a_bad_branch_is_told_from_its_siblings_at_any_depth(spark):
    paths = [f"/a/b/c/d/e/{kind}/{i}" for kind in ("spam", "fine", "good") for i in range(40)] + ["/" + "deep/" * 12]
    pages = spark.createDataFrame([(i, f"http://shop.org{path}") for i, path in enumerate(paths)], "page_id long, url string")
    labels = pages.select("page_id", F.col("url").contains("spam").alias("bad")).where("page_id % 2 = 0")
    found = {r.page_id: r for r in url_templates.judge_urls(pages, labels).collect()}
    assert [found[i].verdict for i in range(121)] == ["block"] * 40 + ["allow"] * 81
    assert url_templates.judge_urls(pages.where("false"), labels.where("false")).count() == 0


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 8)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[:200] = vectors[0]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 8), (2002, [None] * 8), (2003, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for row in vector_search.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        found[row.query_id].append(row.vec_id)
    hits = 0
    for query in range(0, 1500, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:5]
        assert len(found[query]) == 5
        hits += len(set(best) & set(found[query]))
    assert sorted(found) == list(range(0, 1500, 20)) and hits >= 0.9 * 5 * 75
    few = table.where("vec_id < 1003 and vec_id > 1000 or vec_id = 1000")
    assert vector_search.nearest_neighbours(few, few.where("vec_id = 1000")).count() == 2
    assert vector_search.nearest_neighbours(table.where("false"), table.where("false")).count() == 0


def test_hardly_a_neighbour_is_missed_over_many_lists(spark):
    vectors, hits = np.random.default_rng(0).normal(size=(8000, 12)), 0
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(table, table.where("vec_id % 40 = 0"), 5).groupBy("query_id").agg(F.collect_set("vec_id").alias("ids"))
    for row in found.collect():
        best = [i for i in np.argsort(-(vectors @ vectors[row.query_id])) if i != row.query_id][:5]
        hits += len(set(best) & set(row.ids))
    assert hits >= 0.99 * 5 * 200
