"""Properties of the repair and upsert jobs on the sample tables."""

import os

import pytest
from pyspark.sql import functions as F

from crmflow.functions.text import norm_key
from crmflow.operators import buyers as by
from crmflow.operators import repair as rp
from crmflow.plans import buyers as buyer_jobs
from crmflow.plans import repair
from crmflow.session import Tables

FOLDERS = ["sf0.01", "odd"]


def _tables(spark, folder):
    return Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_contact_dedupe_matches_dry_run_and_is_idempotent(spark, folder):
    t = _tables(spark, folder)
    contacts = t("contacts")
    refs = rp.referenced_ids(rp.contact_referrers(t("linked_records")), "contact_id")
    removed = rp.surplus_rows(contacts, norm_key("member_id"), refs)
    n = removed.count()
    assert n == rp.count_surplus(contacts, norm_key("member_id"), refs).first().n_surplus
    assert removed.join(refs, removed["id"] == refs["__ref"], "left_semi").count() == 0
    after = rp.drop_rows(contacts, removed)
    assert after.count() == contacts.count() - n
    assert rp.surplus_rows(after, norm_key("member_id"), refs).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_product_report_counts_agree_with_dedupe(spark, folder):
    t = _tables(spark, folder)
    report = repair.duplicate_product_report(spark, t.dir)
    removable = report.agg(F.sum("n_removable")).first()[0] or 0
    assert repair.dedupe_products(spark, t.dir).count() == removable


@pytest.mark.parametrize("folder", FOLDERS)
def test_pay_system_consolidation_leaves_no_alias(spark, folder):
    t = _tables(spark, folder)
    codes = t("ref_codes").filter(F.col("kind") == "pay_system")
    canonical = codes.filter(norm_key("name") == "cb").first().id
    aliases = rp.matching_codes(codes, "CB").filter(F.col("id") != canonical).select(F.col("id").alias("alias_id"))
    for name in ("contacts", "payments", "linked_records"):
        table = t(name)
        remapped = rp.remap_references(table, "pay_system_id", aliases, canonical)
        assert remapped.count() == table.count()
        left = remapped.join(aliases, remapped["pay_system_id"] == aliases["alias_id"], "left_semi").count()
        assert left == 0
        again = rp.remap_references(remapped, "pay_system_id", aliases, canonical)
        assert again.exceptAll(remapped).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_buyer_upsert_touches_every_staged_member(spark, folder):
    t = _tables(spark, folder)
    staged = buyer_jobs.staged_buyers(t)
    files = t("landed_files").select("file_id", "folder", "landed_at").filter(F.col("folder") == "Files")
    changes = by.buyer_contact_changes(staged, files, t("contacts"))
    nxt = by.apply_contact_changes(t("contacts"), changes)
    keys = staged.filter(F.col("member_id_pl").isNotNull() & (F.rtrim("member_id_pl") != "")).select(
        norm_key("member_id_pl").alias("k")).distinct()
    present = nxt.select(norm_key("member_id").alias("k")).distinct()
    assert keys.join(present, "k", "left_anti").count() == 0
    inserts = changes.filter(F.col("action") == "insert").count()
    assert nxt.count() == t("contacts").count() + inserts
    assert nxt.select("id").distinct().count() == nxt.count()
