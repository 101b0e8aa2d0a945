"""The checked broadcast: hinted under its bound, a shuffle join beyond it, same rows either way."""

from __future__ import annotations

from tidemark.functions.joins import broadcast_if_small, row_width


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_side_is_broadcast_and_large_side_is_not(spark):
    big = spark.range(2000).selectExpr("id % 50 AS k", "id AS v")
    small = spark.range(50).selectExpr("id AS k", "cast(id AS string) AS name")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = big.join(broadcast_if_small(small), "k")
        shuffled = big.join(broadcast_if_small(small, max_bytes=row_width(small) * 49), "k")
        assert "BroadcastHashJoin" in _plan(hinted)
        assert "BroadcastHashJoin" not in _plan(shuffled)
        assert sorted(hinted.collect()) == sorted(shuffled.collect())
        assert hinted.count() == 2000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_row_width_counts_strings_wider():
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType

    class Stub:
        schema = StructType([StructField("a", DoubleType()), StructField("b", StringType())])

    assert row_width(Stub()) == 8 + 32


def test_combined_stage_is_the_same_when_the_panel_is_shuffled(spark, tiny_dir, monkeypatch):
    from tidemark.jobs import market
    from tidemark.operators import alignment

    broadcast = market.combined_of(spark, tiny_dir)
    expected = sorted(broadcast.collect())
    monkeypatch.setattr(alignment, "broadcast_if_small", lambda small: small)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = market.combined_of(spark, tiny_dir)
        assert "BroadcastHashJoin" not in _plan(shuffled)
        assert sorted(shuffled.collect()) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
