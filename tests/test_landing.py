import os

from crmflow.plans import imports
from crmflow.plans.landing import land_files

ODD_NAMES = [("Products", "2024-01-02_03:04:05Products.csv"), ("Products", ".hidden.csv"), ("Products", "_started"), ("Files", "a b  c.xml"),
             ("Files", "100%25 [x]{y}*?.xml"), ("_own", "plain.csv"), ("Фид", "файл;é.csv"), ("Files", "empty")]


def drop(root, folder, name, content, at=None):
    os.makedirs(root / folder, exist_ok=True)
    (root / folder / name).write_bytes(content)
    if at:
        os.utime(root / folder / name, (at, at))


def landed_rows(spark, path):
    return sorted((r.folder, r.file_name, r.n_bytes, bytes(r.content)) for r in spark.read.parquet(path).collect())


def test_every_file_lands_once(spark, tmp_path):
    root, table = tmp_path / "drop", str(tmp_path / "landed_files.parquet")
    for i, (folder, name) in enumerate(ODD_NAMES):
        drop(root, folder, name, b"\x00\xff%d" % i * (i < 7))
    (root / "not-in-a-folder").write_bytes(b"x")
    drop(root / "Files", "deeper", "file", b"x")
    added = land_files(spark, str(root), table)
    expected = sorted((f, n, len(c), c) for i, (f, n) in enumerate(ODD_NAMES) for c in [b"\x00\xff%d" % i * (i < 7)])
    assert landed_rows(spark, table) == expected and added.count() == len(expected)
    ids = [r.file_id for r in spark.read.parquet(table).collect()]
    assert len(set(ids)) == len(ids) and None not in ids
    assert land_files(spark, str(root), table).collect() == []
    assert landed_rows(spark, table) == expected
    assert (root / "Products" / ".hidden.csv").read_bytes() == b"\x00\xff1"


def test_files_that_return(spark, tmp_path):
    root, table = tmp_path / "drop", str(tmp_path / "landed_files.parquet")
    for name in ("same", "changed", "_changed"):
        drop(root, "Products", name, b"old", at=1_700_000_000)
    land_files(spark, str(root), table)
    drop(root, "Products", "same", b"old", at=1_700_000_100)
    for name in ("changed", "_changed"):
        drop(root, "Products", name, b"new", at=1_600_000_000)
    drop(root, "Products", "late", b"x", at=1_500_000_000)
    assert sorted((r.file_name, bytes(r.content)) for r in land_files(spark, str(root), table).collect()) == [
        ("_changed", b"new"), ("changed", b"new"), ("late", b"x")]
    assert len(landed_rows(spark, table)) == 6


def test_an_empty_drop_folder(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    assert land_files(spark, str(tmp_path / "drop"), str(tmp_path / "table")).collect() == []


def test_imports_read_the_landed_table(spark, tmp_path, sf001):
    """Import jobs give the same rows whether the files came as a table or from a folder."""
    rows = spark.read.parquet(f"{sf001}/landed_files.parquet").orderBy("landed_at", "file_id").collect()
    for r in rows:
        drop(tmp_path / "drop", r.folder, r.file_name, bytes(r.content))
    for name in os.listdir(sf001):
        if name != "landed_files.parquet":
            os.symlink(f"{sf001}/{name}", tmp_path / name)
    land_files(spark, str(tmp_path / "drop"), str(tmp_path / "landed_files.parquet"))
    both = [sorted(map(str, imports.import_line_updates(spark, folder).collect())) for folder in (sf001, str(tmp_path))]
    assert both[0] == both[1] and both[0]
