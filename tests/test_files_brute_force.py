"""Archive and XML jobs against straightforward pure-Python versions over the same tables."""

import io
import os
import re
import xml.etree.ElementTree as ET
import zipfile
from datetime import date

import duckdb
import pytest

from crmflow.operators.catalog import FEED_TOKENS
from crmflow.plans import buyers, catalog
from crmflow.sources.buyers_xml import BUYER_FIELDS
from written_tables import write_table

FOLDERS = ["sf0.01", "odd", "sf0.001"]


def _landed(folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "landed_files.parquet")
    return duckdb.connect().execute(f"SELECT file_id, folder, file_name, content FROM '{path}'").fetchall()


def _archive_date(name):
    found = []
    for m in re.finditer(r"(?=([0-9]{4})_([0-9]{2})_([0-9]{2}))", name):
        try:
            found.append(date(int(m.group(1)), int(m.group(2)), int(m.group(3))))
        except ValueError:
            pass
    return max(found) if found else None


def expected_catalog_rows(rows):
    out = []
    for fid, folder, name, content in rows:
        if folder != "Catalogs":
            continue
        try:
            z = zipfile.ZipFile(io.BytesIO(content))
            infos = [i for i in z.infolist() if not i.is_dir()]
        except zipfile.BadZipFile:
            continue
        for token in FEED_TOKENS:
            names = [i.filename for i in infos if "/" not in i.filename and token in i.filename]
            if not names:
                continue
            member = max(names)
            text = z.read(member).decode("cp1251", errors="replace")
            pieces = re.split(r"\r?\n", text)
            if pieces and pieces[-1] == "":
                pieces = pieces[:-1]
            for n, line in enumerate(pieces, start=1):
                if line:
                    out.append((fid, name, _archive_date(name), token, member, n, tuple(line.split(";"))))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_catalog_backfill_matches_python(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = sorted(((r.archive_id, r.archive_name, r.archive_date, r.feed, r.member, r.line_no, tuple(r.fields))
                  for r in catalog.catalog_backfill(spark, tables).collect()), key=repr)
    assert got == expected_catalog_rows(_landed(folder))


def expected_buyers(rows):
    out = []
    for fid, folder, _, content in rows:
        if folder != "Files":
            continue
        text = content.decode("utf-8", errors="replace").replace("&#x03;", "")
        try:
            root = ET.fromstring(text.encode("utf-8"))
        except ET.ParseError:
            continue
        if root.tag != "Buyers":
            continue
        for n, row in enumerate([e for e in root if e.tag == "row"], start=1):
            vals = []
            for tag, _ in BUYER_FIELDS:
                hits = [e for e in row if e.tag == tag]
                vals.append(None if not hits else "".join(hits[0].itertext())[:250])
            out.append((fid, n, *vals))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_stage_buyers_matches_python(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = sorted((tuple(r) for r in buyers.stage_buyers(spark, tables).collect()), key=repr)
    assert got == expected_buyers(_landed(folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_unknown_cities_and_minting(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    staged = expected_buyers(_landed(folder))
    city_idx = 2 + [c for _, c in BUYER_FIELDS].index("city")
    con = duckdb.connect()
    known = {r[0] for r in con.execute(
        f"SELECT lower(rtrim(name)) FROM '{tables}/ref_codes.parquet' WHERE kind = 'city' AND name IS NOT NULL").fetchall()}
    groups = {}
    for r in staged:
        c = r[city_idx]
        if c is None:
            continue
        k = c.rstrip(" ").lower()
        if k in known:
            continue
        spelling, n = groups.get(k, (c, 0))
        groups[k] = (min(spelling, c), n + 1)
    got = {(r.city, r.n_rows) for r in buyers.unknown_cities(spark, tables).collect()}
    assert got == set(groups.values())
    minted = buyers.add_missing_cities(spark, tables).collect()
    assert {r.name for r in minted} == {s for s, _ in groups.values() if s != ""}
    assert len({r.id for r in minted}) == len(minted)
    again = buyers.add_missing_cities(spark, tables).collect()
    assert {(r.id, r.name) for r in again} == {(r.id, r.name) for r in minted}


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_members_within_five_percent(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    staged = expected_buyers(_landed(folder))
    city_idx = 2 + [c for _, c in BUYER_FIELDS].index("city")
    exact = {}
    for r in staged:
        k = None if r[city_idx] is None else r[city_idx].rstrip(" ").lower()
        exact.setdefault(k, set())
        if r[2] is not None:
            exact[k].add(r[2])
    got = {r.city: r.est_members for r in buyers.approx_distinct_buyers_per_city(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, members in exact.items():
        assert abs(got[k] - len(members)) <= 0.05 * len(members)


def test_xml_edge_cases(spark, tables_dir):
    long_text = "x" * 300
    # Made-up buyer document: a control escape, a repeated element, an absent and an empty one.
    doc = ("<Buyers><row><BuyerID>007</BuyerID><email>a&#x03;b</email><email>second</email>"
           f"<lastName></lastName><cellphone>{long_text}</cellphone><sendEmailKM>1</sendEmailKM>"
           "<sendSMSlKM>0</sendSMSlKM><buyerid>lower</buyerid></row></Buyers>")
    bad = "<Buyers><row><BuyerID>1</row></Buyers>"
    from datetime import datetime
    rows = [(1, "Files", "a.xml", datetime(2024, 1, 1), len(doc.encode()), bytearray(doc.encode())),
            (2, "Files", "b.xml", datetime(2024, 1, 1), len(bad), bytearray(bad.encode()))]
    write_table(spark, tables_dir, "landed_files", rows,
                "file_id bigint, folder string, file_name string, landed_at timestamp_ntz, n_bytes bigint, content binary")
    write_table(spark, tables_dir, "ref_codes", [(1, "city", None, "Kyiv")], "id bigint, kind string, code string, name string")
    got = buyers.stage_buyers(spark, tables_dir, tables_dir + "/out").collect()
    assert len(got) == 1
    r = got[0]
    assert (r.member_id_pl, r.email, r.surname, r.given_name) == ("007", "ab", "", None)
    assert len(r.phone) == 250
    assert (r.acceptance_sms_km, r.acceptance_email_km) == ("1", "0")
    rejected = spark.read.parquet(tables_dir + "/out/rejected").collect()
    assert [x.file_id for x in rejected] == [2]


def test_routing_rules(spark, tables_dir):
    from datetime import datetime
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name in ["RUSH_Buyers_1.csv", "RUSH_Buyers_2.csv", "rush_ours.csv", "sub/RUSH_Prods.csv"]:
            z.writestr(name, "1;2\r\n")
    data = buf.getvalue()
    rows = [(1, "Catalogs", "RUSH_Catalogs_2024_01_01.zip", datetime(2024, 1, 1), len(data), bytearray(data)),
            (2, "Catalogs", "readme_2024_01_02.txt", datetime(2024, 1, 1), 3, bytearray(b"abc"))]
    write_table(spark, tables_dir, "landed_files", rows,
                "file_id bigint, folder string, file_name string, landed_at timestamp_ntz, n_bytes bigint, content binary")
    got = [(r.feed, r.member) for r in catalog.route_catalog_members(spark, tables_dir).collect()]
    assert got == [("RUSH_Buyers", "RUSH_Buyers_2.csv")]
    members = {(r.member, r.top_level) for r in catalog.unzip_archives(spark, tables_dir).collect()}
    assert ("sub/RUSH_Prods.csv", False) in members and len(members) == 4
    assert catalog.ingest_catalog(spark, tables_dir).count() == 0


def test_unknown_city_rules(spark):
    from crmflow.operators.buyers import unknown_cities

    staged = spark.createDataFrame([("kyiv",), ("Lviv",), ("Lviv ",), ("",), (None,), (" Kyiv",)], "city string")
    codes = spark.createDataFrame([(1, "city", None, "Kyiv")], "id bigint, kind string, code string, name string")
    got = {(r.city, r.n_rows) for r in unknown_cities(staged, codes).collect()}
    assert got == {("Lviv", 2), ("", 1), (" Kyiv", 1)}
