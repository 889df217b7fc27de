"""Joins with one key on half of all rows: the same results, and no task with most of the rows."""

import re

import pytest
from pyspark.sql import functions as F

from crmflow.operators import spread
from crmflow.operators.components import connected_components
from crmflow.operators.identities import repeated_rows, repoint
from crmflow.operators.lines import classify_line_updates


@pytest.fixture
def uneven(spark, monkeypatch):
    """Small parts, and neither broadcasts by the planner nor adaptive plans that could even out a join."""
    monkeypatch.setattr(spread, "HOT_ROWS", 100)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def largest_share(df):
    """The part of all rows that the fullest task of the last join has."""
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_same_rows_as_a_plain_join(spark, uneven, how):
    key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 5 == 0, None).otherwise(F.col("id") % 90)
    rows = spark.range(4000).select("id", key.alias("k"), (F.col("id") % 3).alias("l"))
    values = spark.createDataFrame([(k, l, f"{k}-{l}-{i}") for k in [*range(80), None] for l in (0, 1, None) for i in range(1 + (k == 7))],
                                   "k long, l long, v string")
    found, plain = spread.spread_join(rows, values, ["k", "l"], how), rows.join(values, ["k", "l"], how)
    assert found.columns == plain.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect()))
    assert spread.spread_join(rows.limit(0), values, ["k", "l"], how).count() == 0


def test_one_key_or_none_on_half_of_the_rows(spark, uneven):
    for hot in (7, None):
        rows = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, hot).otherwise(F.col("id")).alias("k"))
        values = spark.range(4000).select(F.col("id").alias("k"), F.lit(1).alias("v"))
        assert largest_share(rows.join(values, "k", "left")) > 0.5
        assert largest_share(spread.spread_join(rows, values, ["k"], "left")) < 0.3


def test_lines_of_one_order(spark, uneven):
    number = F.when(F.col("id") % 2 == 0, "A-1").otherwise(F.concat(F.lit("B-"), F.col("id")))
    fields = F.array(number, F.lit("1"), F.lit("name"), F.lit("sku"), F.lit("2"), F.lit("3"))
    lines = spark.range(4000).select(F.lit(1).alias("file_id"), F.col("id").alias("line_no"), F.lit(6).alias("n_fields"), fields.alias("fields"))
    orders = spark.createDataFrame([(1, "a-1 "), (2, "B-1"), (3, "B-3")], "id long, number string")
    order_lines = spark.createDataFrame([(1, 1), (2, 1)], "order_id long, item_number int")
    classed = classify_line_updates(lines, orders, order_lines)
    assert {r["class"]: r["count"] for r in classed.groupBy("class").count().collect()} == {"matched": 2001, "no_line": 1, "unknown_order": 1998}
    assert largest_share(classed) < 0.3


def test_file_lines_are_shuffled_once(spark, uneven, capsys):
    lines = spark.createDataFrame([(1, 1, 6, ["A", "1", "name", "sku", "2", "3"])], "file_id long, line_no int, n_fields int, fields array<string>")
    orders = spark.createDataFrame([(1, "A")], "id long, number string")
    classify_line_updates(lines, orders, spark.createDataFrame([(1, 1)], "order_id long, item_number int")).explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert len(shuffled) > 1
    assert sum("line_no#" in columns for columns in shuffled) == 1


def test_repeated_keys_and_references_to_one_row(spark, uneven):
    table = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, "M").otherwise(F.col("id").cast("string")).alias("code"))
    merged = repeated_rows(table, "code")
    assert merged.agg(F.count("*"), F.max("kept_id"), F.min("removed_id")).first()[:] == (1999, 0, 2)
    assert largest_share(merged) < 0.3
    owned = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, 2).when(F.col("id") % 3 == 0, None).otherwise(F.col("id")).alias("owner"))
    pointed = repoint(owned, ["owner"], merged)
    assert pointed.columns == ["id", "owner"]
    assert pointed.filter("owner = 0").count() == 2000 and pointed.filter("owner is null").count() == 667
    assert largest_share(pointed) < 0.3


def test_component_with_one_node_that_all_others_link_to(spark, uneven):
    star = spark.range(1, 1500).select(F.col("id").alias("a"), F.lit(0).cast("long").alias("b"))
    chain = spark.range(2001, 2020).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = {r.a: r.b for r in connected_components(star.union(chain)).collect()}
    assert found == {**dict.fromkeys(range(1, 1500), 0), **dict.fromkeys(range(2001, 2020), 2000)}
