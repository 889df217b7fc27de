"""Which contacts are one person, and which rows repeat another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmflow.functions.text import norm_key
from crmflow.operators.components import connected_components
from crmflow.operators.spread import spread_join

IDENTITY_COLUMNS = ("member_id", "email", "number_active_card")


def filled_key(column: str):
    """The column's comparison key; null when it is null or empty."""
    return F.nullif(norm_key(column), F.lit(""))


def link_contact_identities(contacts: DataFrame) -> DataFrame:
    """Group contacts that share a member id, an email or a card, over any number of links.

    Every contact is linked only to the smallest id that has the same value, so
    a value shared by many contacts gives no more links than contacts.
    Output: ``id, person_id, n_contacts, n_member_ids``.
    """
    values = contacts.select("id", F.posexplode(F.array(*map(filled_key, IDENTITY_COLUMNS))).alias("kind", "value")).dropna()
    first = values.groupBy("kind", "value").agg(F.min("id").alias("b"), F.count("*").alias("n"))
    links = spread_join(values, first.drop("n"), ["kind", "value"], sizes=first.drop("b")).filter("id > b").select(F.col("id").alias("a"), "b").distinct()
    roots = connected_components(links)
    people = contacts.select("id", filled_key("member_id").alias("member")).join(roots, F.col("id") == F.col("a"), "left")
    people = people.select("id", "member", F.coalesce("b", "id").alias("person_id"))
    per_member = people.groupBy("person_id", "member").agg(F.count("*").alias("n"))
    sizes = per_member.groupBy("person_id").agg(F.sum("n").alias("n_contacts"), F.count("member").alias("n_member_ids"))
    return people.join(sizes, "person_id").select("id", "person_id", "n_contacts", "n_member_ids")


def repeated_rows(table: DataFrame, key: str) -> DataFrame:
    """``removed_id`` and ``kept_id`` for every row that repeats the key of a row with a smaller id."""
    rows = table.select("id", filled_key(key).alias("__k")).filter(F.col("__k").isNotNull())
    first = rows.groupBy("__k").agg(F.min("id").alias("kept_id"), F.count("*").alias("n"))
    return spread_join(rows, first.drop("n"), ["__k"], sizes=first.drop("kept_id")).filter("id > kept_id").select(F.col("id").alias("removed_id"), "kept_id")


def repoint(table: DataFrame, columns: list[str], merged: DataFrame) -> DataFrame:
    """``table`` with every reference to a removed row in ``columns`` naming the kept row instead."""
    out = table
    for column in columns:
        pairs = merged.select(F.col("removed_id").alias(column), F.col("kept_id").alias("__kept"))
        value = F.coalesce("__kept", column).alias(column)
        out = spread_join(out, pairs, [column], "left").select(
            *[value if c == column else F.col(c) for c in table.columns])
    return out
