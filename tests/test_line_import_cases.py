"""Hand-made order-line files: classification rules, last row wins, stamping, the newest file."""

from datetime import datetime

from crmflow.operators import lines as ln
from crmflow.plans import imports
from crmflow.sources import landed as ld
from written_tables import write_table

LANDED_SCHEMA = "file_id bigint, folder string, file_name string, landed_at timestamp_ntz, n_bytes bigint, content binary"


def _landed(rows):
    return [(fid, folder, name, datetime(2024, 1, 1), len(data), bytearray(data)) for fid, folder, name, data in rows]


def _tables(spark, folder, files):
    write_table(spark, folder, "landed_files", _landed(files), LANDED_SCHEMA)
    write_table(spark, folder, "crm_orders", [(1, "A ", None), (2, "a", None), (3, "B", None)],
                "id bigint, number string, upload_date timestamp_ntz")
    write_table(spark, folder, "order_lines",
                [(10, 1, 1, "old", "s", 1.0, 1.0, 9.0), (11, 3, 1, "old", "s", 1.0, 1.0, 9.0),
                 (12, 3, 1, "dup", "s", 1.0, 1.0, 9.0)],
                "id bigint, order_id bigint, item_number int, name string, sku string, quantity double, "
                "in_stock double, amount double")


# Made-up partner file covering every class, with a BOM and CRLF line ends.
FILE_TEXT = "\ufeff" + "\r\n".join([
    ";1;Soap;S1;2;5",        # empty order number
    "Z;1;Soap;S1;2;5",       # unknown order
    "A",                     # only one field
    "A;;Soap;S1;2;5",        # blank item
    "A;x;Soap;S1;2;5",       # item not an integer
    "A;9;Soap;S1;2;5",       # no such line
    "A;1;Soap",              # short row
    "A;1;Мило;S1;2,5;5",     # matched
    "",                      # empty line, dropped
    "b;1;First;S2;2;1;extra",
    "B;1;Second;S3;3;2",     # same line again: the later row wins
]) + "\r\n"


def test_classes_follow_the_rules(spark, tables_dir):
    _tables(spark, tables_dir, [(5, "Products", "2024-01-02_10-00-00Products.csv", FILE_TEXT.encode())])
    got = {r.line_no: (r["class"], r.order_id) for r in imports.classify_line_updates(spark, tables_dir).collect()}
    assert got == {
        1: ("malformed", None), 2: ("unknown_order", None), 3: ("malformed", 1), 4: ("blank_item", 1),
        5: ("malformed", 1), 6: ("no_line", 1), 7: ("malformed", 1), 8: ("matched", 1), 10: ("matched", 3),
        11: ("matched", 3),
    }


def test_odd_numbers_and_repeated_rows(spark):
    # Made-up lines: (order number, item number, class, order id, item number as an integer).
    cases = [
        ("a  ", "+1", "matched", 1, 1), ("A", "01", "matched", 1, 1), ("A", "01", "matched", 1, 1),
        ("A", "99999999999", "no_line", 1, None), ("A", "2147483647", "no_line", 1, 2147483647), ("A", " 1", "malformed", 1, None),
        (" A", "1", "unknown_order", None, 1), ("  ", "1", "unknown_order", None, 1), ("", "1", "malformed", None, 1),
        (None, "1", "unknown_order", None, 1), ("C", "1", "unknown_order", None, 1), ("D", "1", "no_line", 4, 1), ("", "", "malformed", None, None),
    ]
    lines = spark.createDataFrame([(1, i, 6, [number, item, "name", "sku", "2,5", "3"]) for i, (number, item, *_) in enumerate(cases)],
                                  "file_id long, line_no int, n_fields int, fields array<string>")
    orders = spark.createDataFrame([(2, "a"), (1, "A "), (1, "A "), (None, "C"), (4, "D"), (5, None), (6, ""), (7, " ")], "id long, number string")
    order_lines = spark.createDataFrame([(1, 1), (1, 1), (1, None), (2, 2147483647), (None, 1), (4, None)], "order_id long, item_number int")
    got = ln.classify_line_updates(lines.union(lines), orders, order_lines).collect()
    values = {"matched": ("name", "sku", 2.5, 3.0)}
    expected = [(1, i, kind, order, item, *values.get(kind, (None,) * 4)) for i, (_, _, kind, order, item) in enumerate(cases)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected * 2))
    assert ln.classify_line_updates(lines.limit(0), orders, order_lines).count() == 0


def test_import_applies_last_row_and_stamps(spark, tables_dir):
    _tables(spark, tables_dir, [(5, "Products", "2024-01-02_10-00-00Products.csv", FILE_TEXT.encode()),
                                (6, "Products", "2023-12-31_10-00-00Products.csv", b"B;1;Old;S;1;1\n")])
    run = imports.run_line_import(spark, tables_dir, datetime(2024, 5, 1))
    got = sorted((r.line_id, r.name, r.quantity) for r in run.updated.collect())
    assert got == [(10, "Мило", 2.5), (11, "Second", 3.0), (12, "Second", 3.0)]
    lines = {r.id: (r.name, r.amount) for r in spark.read.parquet(run.folder + "/order_lines").collect()}
    assert lines[11] == ("Second", 9.0) and len(lines) == 3
    stamps = {r.id: r.upload_date for r in spark.read.parquet(run.folder + "/crm_orders").collect()}
    assert stamps == {1: datetime(2024, 5, 1), 2: None, 3: datetime(2024, 5, 1)}
    rejects = spark.read.parquet(run.folder + "/rejects")
    assert rejects.count() == 7


def test_latest_name_is_rebuilt_even_if_missing(spark, tables_dir):
    files = [(1, "Products", "2024-01-02_10-00-00Products.csv", b""),
             (2, "Products", "copy_2024-03-01_24-00-00Products.csv", b""),
             (3, "Products", "note 2024-02-30_10-00-00 2024-02-01_10-00-00.txt", b"")]
    write_table(spark, tables_dir, "landed_files", _landed(files), LANDED_SCHEMA)
    row = imports.latest_line_file(spark, tables_dir).collect()
    assert [(r.latest_time, r.file_name, r.present) for r in row] == [
        (datetime(2024, 2, 1, 10), "2024-02-01_10-00-00Products.csv", False)]


def test_catalog_date_example(spark, tables_dir):
    files = [(1, "Catalogs", "RUSH_Catalogs_2017_04_20.zip", b""), (2, "Catalogs", "x_2017_13_40.zip", b""),
             (3, "Catalogs", "notes_2017_05_01.txt", b"")]
    write_table(spark, tables_dir, "landed_files", _landed(files), LANDED_SCHEMA)
    row = imports.latest_catalog_archive(spark, tables_dir).first()
    assert (row.archive_name, row.present) == ("RUSH_Catalogs_2017_05_01.zip", False)


def test_read_line_file_keeps_empty_fields_and_lines(spark, tables_dir):
    files = [(1, "Products", "n", b"a;;b;\n\nc\r\n"), (2, "Products", "e", b"")]
    write_table(spark, tables_dir, "landed_files", _landed(files), LANDED_SCHEMA)
    got = sorted((r.file_id, r.line_no, r.n_fields, tuple(r.fields)) for r in imports.read_line_file(spark, tables_dir).collect())
    assert got == [(1, 1, 4, ("a", "", "b", "")), (1, 2, 1, ("",)), (1, 3, 1, ("c",))]


def test_missing_file_fails_and_returns_nothing(spark, tables_dir):
    _tables(spark, tables_dir, [(5, "Products", "no-date.csv", b"A;1;x;y;1;1\n")])
    assert imports.import_line_updates(spark, tables_dir).count() == 0


def test_backlog_newer_name_wins(spark, tables_dir):
    _tables(spark, tables_dir, [(5, "Products", "2024-01-02_10-00-00Products.csv", b"B;1;New;S;1;1\n"),
                                (9, "Products", "2024-01-01_10-00-00Products.csv", b"B;1;Old;S;1;1\n")])
    got = {r.line_id: (r.name, r.source_file_id) for r in imports.apply_all_line_files(spark, tables_dir).collect()}
    assert got == {11: ("New", 5), 12: ("New", 5)}


def test_resolve_ignores_case_and_trailing_spaces(spark):
    orders = spark.createDataFrame([(5, "ab "), (3, "AB"), (9, " ab")], "id bigint, number string")
    texts = spark.createDataFrame([("Ab",), (" ab",), ("",), ("zz",)], "number_text string")
    got = {r.number_text: r.order_id for r in ln.resolve_order_numbers(texts, orders).collect()}
    assert got == {"Ab": 3, " ab": 9, "": None, "zz": None}
    assert ld.PRODUCTS == "Products"


def test_landed_rows_from_a_folder_tree(spark, tmp_path):
    root = tmp_path / "landing"
    (root / "Products").mkdir(parents=True)
    data = "A;1;x;y;1;1\r\nB;2\r\n".encode()
    (root / "Products" / "2024-01-02_10-00-00Products.csv").write_bytes(data)
    landed = ld.landed_from_folder(spark, str(root))
    rows = landed.collect()
    assert [(r.folder, r.file_name, r.n_bytes) for r in rows] == [("Products", "2024-01-02_10-00-00Products.csv", len(data))]
    lines = ld.read_line_file(ld.line_files(landed)).collect()
    assert [(r.line_no, r.n_fields) for r in lines] == [(1, 6), (2, 2)]


def test_split_reader_numbers_lines_like_the_whole_file_reader(spark, tmp_path):
    folder = tmp_path / "Products"
    folder.mkdir()
    # Made-up line file, long enough to span many small blocks.
    body = "\ufeff" + "".join(f"R{i:05d};{i % 7};name {i};S{i};{i % 5},5;{i % 3}\r\n" + ("\n" if i % 11 == 0 else "")
                              for i in range(400))
    data = body.encode("utf-8")
    path = folder / "2024-01-02_10-00-00Products.csv"
    path.write_bytes(data)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        split = ld.read_line_files_split(spark, str(folder))
        got = sorted((r.line_no, r.n_fields, tuple(r.fields)) for r in split.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    whole = ld.read_line_file(ld.landed_from_folder(spark, str(tmp_path)))
    want = sorted((r.line_no, r.n_fields, tuple(r.fields)) for r in whole.collect())
    assert len(want) == 400 + 37
    assert got == want
