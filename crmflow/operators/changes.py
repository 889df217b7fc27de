"""Order history: the latest captured state of each order and its parent chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_order_state(order_changes: DataFrame) -> DataFrame:
    """Reduce change captures to one row per order.

    The chosen version has the greatest ``modified_on``, then ``captured_at``,
    then ``status_id`` with null losing (a struct maximum orders null first).
    ``n_versions`` counts distinct ``(modified_on, status_id)`` pairs, a null
    status being one value.  The versions are grouped first (keeping the
    latest capture of each) and then reduced per order: two plain aggregates
    with partial aggregation before each shuffle, and no row expansion for
    the distinct count.  Exact repeats do not matter.
    """
    versions = order_changes.groupBy("order_id", "modified_on", "status_id").agg(
        F.max(F.struct("captured_at", "number")).alias("w"))
    agg = versions.groupBy("order_id").agg(
        F.max(F.struct("modified_on", F.col("w.captured_at").alias("captured_at"), "status_id",
                       F.col("w.number").alias("number"))).alias("v"),
        F.count("*").alias("n_versions"),
    )
    return agg.select(
        "order_id", F.col("v.number").alias("number"), F.col("v.status_id").alias("status_id"),
        F.col("v.modified_on").alias("modified_on"), F.col("v.captured_at").alias("captured_at"), "n_versions",
    )


def order_parent_roots(orders: DataFrame) -> DataFrame:
    """Follow ``parent_id`` to the top of each order family by pointer jumping.

    Each round joins the unresolved orders with the state of their current
    ancestor: a resolved ancestor resolves the order, an unresolved one lets
    it jump to the ancestor's ancestor, so the distance covered doubles per
    round and a chain of length d needs about log2(d) rounds.  A round that
    resolves nothing leaves only orders that reach a cycle; they get null root
    and depth.

    Only orders that are still open or that are someone's parent can be
    looked up again, so the rounds work on that subset; orders resolved at
    the start that nobody points to (most orders) are set aside once.  The
    working state is checkpointed every round to cut lineage.

    Output: ``order_id, root_id, root_number, depth, dangling``.
    """
    nodes = orders.select(F.col("id").alias("node"), F.col("parent_id").alias("parent"), "number")
    known = orders.select(F.col("id").alias("__known"), F.lit(True).alias("__exists"))
    parents = (orders.select(F.col("parent_id").alias("__p")).filter(F.col("__p").isNotNull()).distinct()
               .withColumn("__is_parent", F.lit(True)))
    # Orders without a parent, most of them, would all meet in one task of the join on the parent.
    linked = nodes.filter(F.col("parent").isNotNull()).join(known, F.col("parent") == known["__known"], "left").drop("__known")
    alone = nodes.filter(F.col("parent").isNull()).withColumn("__exists", F.lit(None).cast("boolean"))
    base = linked.unionByName(alone).join(parents, F.col("node") == parents["__p"], "left")
    is_root = F.col("parent").isNull() | F.col("__exists").isNull()
    start = base.select(
        "node",
        F.when(is_root, F.lit(None).cast("long")).otherwise(F.col("parent")).alias("anc"),
        F.when(is_root, F.lit(None).cast("int")).otherwise(F.lit(1)).alias("dist"),
        F.when(is_root, F.col("node")).alias("root"),
        F.when(is_root, F.col("number")).alias("root_number"),
        F.when(is_root, F.lit(0)).alias("depth"),
        (F.col("parent").isNotNull() & F.col("__exists").isNull()).alias("dangling"),
        is_root.alias("done"),
        F.coalesce(F.col("__is_parent"), F.lit(False)).alias("is_parent"),
    ).checkpoint(eager=True)
    settled = start.filter(F.col("done") & ~F.col("is_parent")).drop("is_parent")
    state = start.filter(~F.col("done") | F.col("is_parent")).drop("is_parent").checkpoint(eager=True)
    open_rows = state.filter(~F.col("done")).count()
    while open_rows:
        a = state.select(*[F.col(c).alias(f"a_{c}") for c in state.columns])
        todo = state.filter(~F.col("done")).join(a, F.col("anc") == F.col("a_node"), "inner")
        advanced = todo.select(
            "node",
            F.when(F.col("a_done"), F.lit(None).cast("long")).otherwise(F.col("a_anc")).alias("anc"),
            F.when(F.col("a_done"), F.lit(None).cast("int")).otherwise(F.col("dist") + F.col("a_dist")).alias("dist"),
            F.when(F.col("a_done"), F.col("a_root")).alias("root"),
            F.when(F.col("a_done"), F.col("a_root_number")).alias("root_number"),
            F.when(F.col("a_done"), F.col("dist") + F.col("a_depth")).alias("depth"),
            F.when(F.col("a_done"), F.col("a_dangling")).otherwise(F.lit(False)).alias("dangling"),
            F.col("a_done").alias("done"),
        )
        state = state.filter(F.col("done")).unionByName(advanced).checkpoint(eager=True)
        still_open = state.filter(~F.col("done")).count()
        if still_open == open_rows:
            break
        open_rows = still_open
    return settled.unionByName(state).select(
        F.col("node").alias("order_id"), F.col("root").alias("root_id"), "root_number",
        F.col("depth").cast("int").alias("depth"), F.coalesce(F.col("dangling") & F.col("done"), F.lit(False)).alias("dangling"),
    )


def order_status_history(order_changes: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per period in which an order kept a status.

    A change takes effect at its ``modified_on``; of several rows with one
    ``modified_on`` the latest capture counts, then the greater status id.
    ``codes`` has ``id`` and ``status``.  Output: ``order_id, status_id, status,
    valid_from, valid_to``; the last period of an order has no end.
    """
    moments = order_changes.groupBy("order_id", "modified_on").agg(F.max(F.struct("captured_at", "status_id")).alias("v"))
    in_time = Window.partitionBy("order_id").orderBy("valid_from")
    moments = moments.select("order_id", F.col("modified_on").alias("valid_from"), F.col("v.status_id").alias("status_id"))
    starts = moments.select(
        "*", F.lag(F.struct("status_id")).over(in_time).alias("before")).filter(
        F.col("before").isNull() | ~F.col("before.status_id").eqNullSafe(F.col("status_id")))
    periods = starts.withColumn("valid_to", F.lead("valid_from").over(in_time))
    return periods.join(codes, F.col("status_id") == codes["id"], "left").select(
        "order_id", "status_id", "status", "valid_from", "valid_to")
