"""Every job that has reference SQL returns exactly the rows DuckDB computes from the same tables."""

import pytest

from crmflow.plans import export, history, identities, imports, repair
from crmflow.plans import buyers as buyer_jobs
from crmflow.streaming import line_updates, order_export
from duck_compare import duck_rows, spark_rows

CASES = [
    (export.orders_in_window, export.ORDERS_IN_WINDOW_SQL),
    (export.due_orders, export.DUE_ORDERS_SQL),
    (export.order_status_feed, export.ORDER_STATUS_FEED_SQL),
    (export.order_products_feed, export.ORDER_PRODUCTS_FEED_SQL),
    (export.order_headers_feed, export.ORDER_HEADERS_FEED_SQL),
    (export.order_discounts_feed, export.ORDER_DISCOUNTS_FEED_SQL),
    (export.render_feed_lines, export.RENDER_FEED_LINES_SQL),
    (export.stamp_first_export, export.STAMP_FIRST_EXPORT_SQL),
    (export.export_orders, export.EXPORT_ORDERS_SQL),
    (export.feed_field_violations, export.FEED_FIELD_VIOLATIONS_SQL),
    (export.export_catch_up, export.EXPORT_CATCH_UP_SQL),
    (history.latest_order_state, history.LATEST_ORDER_STATE_SQL),
    (history.order_status_history, history.ORDER_STATUS_HISTORY_SQL),
    (identities.link_contact_identities, identities.LINK_CONTACT_IDENTITIES_SQL),
    (identities.merge_duplicate_records, identities.MERGE_DUPLICATE_RECORDS_SQL),
    (history.order_parent_roots, history.ORDER_PARENT_ROOTS_SQL),
    (history.dangling_references, history.DANGLING_REFERENCES_SQL),
    (history.repeated_line_items, history.REPEATED_LINE_ITEMS_SQL),
    (repair.dedupe_products, repair.DEDUPE_PRODUCTS_SQL),
    (repair.duplicate_product_report, repair.DUPLICATE_PRODUCT_REPORT_SQL),
    (repair.count_surplus_contacts, repair.COUNT_SURPLUS_CONTACTS_SQL),
    (repair.dedupe_contacts, repair.DEDUPE_CONTACTS_SQL),
    (repair.duplicate_contact_report, repair.DUPLICATE_CONTACT_REPORT_SQL),
    (repair.backfill_contact_payments, repair.BACKFILL_CONTACT_PAYMENTS_SQL),
    (repair.consolidate_pay_systems, repair.CONSOLIDATE_PAY_SYSTEMS_SQL),
    (repair.count_alias_references, repair.COUNT_ALIAS_REFERENCES_SQL),
    (repair.lock_package, repair.LOCK_PACKAGE_SQL),
    (imports.file_manifest, imports.FILE_MANIFEST_SQL),
    (imports.latest_line_file, imports.LATEST_LINE_FILE_SQL),
    (imports.latest_catalog_archive, imports.LATEST_CATALOG_ARCHIVE_SQL),
    (imports.read_line_file, imports.READ_LINE_FILE_SQL),
    (imports.classify_line_updates, imports.CLASSIFY_LINE_UPDATES_SQL),
    (imports.line_file_class_counts, imports.LINE_FILE_CLASS_COUNTS_SQL),
    (imports.resolve_order_by_number, imports.RESOLVE_ORDER_BY_NUMBER_SQL),
    (imports.stamp_upload_date, imports.STAMP_UPLOAD_DATE_SQL),
    (imports.import_line_updates, imports.IMPORT_LINE_UPDATES_SQL),
    (imports.apply_all_line_files, imports.APPLY_ALL_LINE_FILES_SQL),
    (buyer_jobs.read_buyer_blobs, buyer_jobs.READ_BUYER_BLOBS_SQL),
    (order_export.stream_order_export, order_export.STREAM_ORDER_EXPORT_SQL),
    (line_updates.stream_line_updates, imports.APPLY_ALL_LINE_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, sql, which):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert spark_rows(job(spark, folder)) == duck_rows(folder, sql)
