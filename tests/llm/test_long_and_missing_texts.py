"""Texts of over a megabyte, repeated rows, and tables without rows, in operators on whole texts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillflow.llm import chat_format, quality_classifier, quality_rules, sentencepiece_codec, simhash

LONG = "The cat sat on the mat, again. " * 40_000
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(1, LONG), (1, LONG), (2, "Short.")], SCHEMA)


@pytest.fixture(scope="module")
def chat_model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_encoding(docs):
    model = sentencepiece_codec.read_model()
    rows = sentencepiece_codec.encode_documents(docs, model).where("doc_id = 1").collect()
    expected = sentencepiece_codec.codec(model).model.encode(LONG)
    assert [row.token_ids == expected for row in rows] == [True, True]


def test_measures_and_fingerprints(docs):
    rows = quality_rules.text_measures(docs, ["doc_id"]).where("doc_id = 1").collect()
    assert [(row.n_words, row.n_repeat_words) for row in rows] == [(280_000, 280_000)] * 2
    groups = simhash.near_duplicate_groups(docs).where("doc_id = 1").collect()
    assert len(groups) == 2 and len({row.fingerprint for row in groups}) == 1


def test_conversations(spark, chat_model):
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "assistant", LONG), (1, 1, "assistant", LONG)], "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(turns, chat_model)
    row = chat_format.read_back(formatted).first()
    assert (row.n_turns, row.loss_chars) == (3, 2 * len(LONG))
    assert chat_format.read_back(chat_format.format_conversations(turns.where("false"), chat_model)).count() == 0


def test_grades(spark, docs):
    graded = spark.createDataFrame([("Good words here.", 2), ("BAD!!", 1)] * 20, "text string, grade int")
    model = quality_classifier.fit_quality_model(graded)
    rows = quality_classifier.grade_documents(docs, model).where("doc_id = 1").collect()
    assert len(rows) == 2 and rows[0] == rows[1]
    assert quality_classifier.grade_documents(docs.where("false"), model).count() == 0
    assert quality_rules.text_measures(docs.where(F.lit(False)), ["doc_id"]).count() == 0
