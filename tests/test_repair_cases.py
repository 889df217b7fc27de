"""Hand-made cases for deduplication, backfill, lookup consolidation and the package flags."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from crmflow.functions.text import norm_key
from crmflow.operators import repair as rp
from crmflow.plans import repair
from written_tables import write_table


def test_dedupe_example(spark):
    products = spark.createDataFrame([(1, "X", "p"), (2, "x ", "p"), (3, "X", "p"), (4, None, "p"), (5, None, "p")],
                                     "id bigint, code string, name string")
    refs = rp.referenced_ids(spark.createDataFrame([(1,), (1,), (None,)], "product_id bigint"), "product_id")
    removed = {r.id for r in rp.surplus_rows(products, norm_key("code"), refs).collect()}
    assert removed == {3, 5}
    assert rp.count_surplus(products, norm_key("code"), refs).first().n_surplus == 2
    rest = rp.drop_rows(products, products.filter(F.col("id").isin(3, 5)))
    assert rp.surplus_rows(rest, norm_key("code"), refs).count() == 0


def test_backfill_ties_and_missing(spark):
    contacts = spark.createDataFrame([(1, "a", 7, "old"), (2, "b", 8, "keep?")],
                                     "id bigint, name string, pay_system_id bigint, pay_system_account string")
    t = datetime(2024, 1, 1)
    payments = spark.createDataFrame([(10, 1, 3, "x" * 300, t), (11, 1, 4, None, t), (12, 1, 5, "z", None)],
                                     "id bigint, contact_id bigint, pay_system_id bigint, payment_account string, created_on timestamp_ntz")
    got = {r.id: (r.pay_system_id, r.pay_system_account) for r in rp.backfill_latest_payment(contacts, payments).collect()}
    assert got == {1: (4, ""), 2: (None, "")}


def _pay_tables(spark, folder, names):
    codes = [(i + 1, "pay_system", None, n) for i, n in enumerate(names)] + [(99, "setting", "Maintainer", "Team")]
    write_table(spark, folder, "ref_codes", codes, "id bigint, kind string, code string, name string")
    write_table(spark, folder, "contacts", [(1, "c", 2), (2, "d", 1), (3, "e", None)],
                "id bigint, name string, pay_system_id bigint")
    write_table(spark, folder, "payments", [(1, 1, 3), (2, 1, 4)], "id bigint, contact_id bigint, pay_system_id bigint")
    write_table(spark, folder, "linked_records", [(1, "lead", 3), (2, "case", None)],
                "id bigint, entity string, pay_system_id bigint")


def test_consolidate_example(spark, tables_dir):
    _pay_tables(spark, tables_dir, ["CB", "CB old", "xcbx", "Cash", None])
    got = {r.source: r.n_remapped for r in repair.consolidate_pay_systems(spark, tables_dir).collect()}
    assert got == {"contacts.pay_system_id": 1, "payments.pay_system_id": 1, "linked_records.pay_system_id": 1}


def test_consolidate_refuses_without_one_canonical(spark, tables_dir):
    _pay_tables(spark, tables_dir, ["CB ", "cb", "Cash"])
    with pytest.raises(repair.RepairError):
        repair.consolidate_pay_systems(spark, tables_dir)


def test_lock_package_cases(spark, tables_dir):
    write_table(spark, tables_dir, "sys_packages",
                [(1, "Orders", 0, 0, 2, "x"), (2, "Twin", 0, 0, 1, None), (3, "twin ", 0, 0, 1, None)],
                "id bigint, name string, is_changed int, is_locked int, install_type int, maintainer string")
    write_table(spark, tables_dir, "package_items", [(10, 1, "schema", "s", 0, None), (11, 2, "schema", "s", 0, 0)],
                "id bigint, package_id bigint, kind string, name string, is_changed int, is_locked int")
    write_table(spark, tables_dir, "ref_codes", [(1, "city", None, "Kyiv")], "id bigint, kind string, code string, name string")
    got = sorted(tuple(r) for r in repair.lock_package(spark, tables_dir, "orders ").collect())
    assert got == [("package_items", 10, 1, 1, None, None), ("sys_packages", 1, 1, 1, 0, None)]
    assert repair.lock_package(spark, tables_dir, "nothing").count() == 0
    with pytest.raises(repair.RepairError):
        repair.lock_package(spark, tables_dir, "TWIN")


def test_name_matching_and_key_resolution(spark):
    from crmflow.operators.lookups import match_names, resolve_ids

    codes = spark.createDataFrame([(1, "CB"), (2, "cb old"), (3, "Cash"), (4, None), (5, "CB  ")], "id bigint, name string")
    assert {r.id for r in match_names(codes, contains="CB").collect()} == {1, 2, 5}
    assert {r.id for r in match_names(codes, equals="cb").collect()} == {1, 5}
    assert {r.id for r in match_names(codes, exclude="CB").collect()} == {2, 3}
    lookup = spark.createDataFrame([(10, 7), (11, 7), (12, 8)], "id bigint, code int")
    df = spark.createDataFrame([(1, 7), (2, 0), (3, 9), (4, None)], "row int, code int")
    got = {r.row: r.resolved_id for r in resolve_ids(df, "code", lookup, "code", empty=0, empty_id=0).collect()}
    assert got == {1: 10, 2: 0, 3: None, 4: None}
