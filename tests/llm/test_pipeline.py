"""Stages of the corpus pipeline on made-up rows with null and repeated ids and clashing column names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, toxic int, labelled string, rejected boolean"
WORDS = [f"{a}{b}" for a in ("mel", "tor", "ven", "sap", "lun") for b in ("a", "ode", "ik", "um", "est", "ory")]


def _table(spark, rows: list[tuple]):
    return spark.createDataFrame([(k, t, "en", "s", len(t or ""), 0, "x", None) for k, t in rows], SCHEMA).repartition(3)


def _texts(df) -> list[tuple]:
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def words():
    rng = random.Random(8)
    return lambda n: " ".join(rng.choices(WORDS, k=n)) + "."


def test_toxic_rows_go_whatever_their_id(spark, words, tmp_path):
    """``grumblefoul`` stands for an offensive word."""
    foul = lambda: f"{words(9)} You grumblefoul {words(3)}"
    rows = [(k, foul() if k % 5 == 0 else words(20)) for k in range(300)]
    labels = [(k, int(k % 5 == 0)) for k in range(300)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    clean, shared = words(12), words(15)
    docs = _table(spark, [*rows, (None, foul()), (None, clean), (500, foul()), (500, shared), (400, None), (401, "")])
    kept = pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert _texts(kept) == sorted([r for r in rows if r[0] % 5] + [(None, clean), (500, shared), (400, None), (401, "")], key=str)


def test_one_of_each_text_stays_whatever_its_id(spark, words):
    one, two, three = words(30), words(30), words(30)
    rows = [(1, one), (1, two), (None, two), (None, three), (None, three), (3, three), (3, three), (5, None), (6, "")]
    for stage in (pipeline.drop_exact_copies, pipeline.drop_near_copies):
        docs = _table(spark, rows)
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        texts = [text for _, text in _texts(kept) if text]
        assert sorted(texts) == sorted([one, two, three]), stage
    near = _table(spark, [(1, one), (1, two), (2, one[:-1] + " end."), (None, two + " more")])
    assert len(_texts(pipeline.drop_near_copies(spark, near, ""))) == 2


def test_every_stage_takes_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in pipeline.STAGES:
        docs = _table(spark, [(1, "")]).limit(0)
        assert stage(spark, docs, str(tmp_path)).count() == 0, name
