"""Damaged, encrypted and oddly encoded partner files are set aside or read, and never stop a job."""

import glob
import io
import os
import zipfile
from datetime import datetime

import pytest

from written_tables import write_table
from crmflow.plans import buyers, catalog, imports
from crmflow.session import work_root
from crmflow.streaming import catalog as catalog_stream

LANDED = "file_id bigint, folder string, file_name string, landed_at timestamp_ntz, n_bytes bigint, content binary"


def archive(members, compression=zipfile.ZIP_DEFLATED):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", compression) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return out.getvalue()


GOOD = archive({"RUSH_Ours_1.csv": "a;b\r\n\r\nc;\r\n", "RUSH_Ours_2.csv": "Їжак;1\n".encode("cp1251"), "sub/RUSH_Prods.csv": "x", "readme.txt": "no"})
STORED = archive({"RUSH_Ours.csv": "text text", "decoy.txt": "decoy decoy"}, zipfile.ZIP_STORED)
BAD_DECOY = STORED.replace(b"decoy decoy", b"decoy dec0y")
DEFLATED = bytearray(archive({"RUSH_Ours.csv": "abc" * 500}))
DEFLATED[45:55] = b"\xff" * 10  # made-up damage inside the compressed data
ENCRYPTED = bytearray(STORED)
for sign, flags in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
    at = -1
    while (at := ENCRYPTED.find(sign, at + 1)) >= 0:
        ENCRYPTED[at + flags] |= 1  # marks the member as encrypted

ARCHIVES = {1: GOOD, 2: BAD_DECOY, 3: bytes(DEFLATED), 4: bytes(ENCRYPTED), 5: b"no archive", 6: b""}


def landed(spark, folder, contents, kind, name):
    rows = [(i, kind, name.format(i), datetime(2024, 1, i), len(c), bytearray(c)) for i, c in contents.items()]
    write_table(spark, folder, "landed_files", rows, LANDED)


def test_only_sound_archives_are_staged(spark, tables_dir):
    landed(spark, tables_dir, ARCHIVES, "Catalogs", "RUSH_Catalogs_2024_01_0{}.zip")
    expected = [(1, "RUSH_Ours", "RUSH_Ours_2.csv", 1, ["Їжак", "1"])]
    for job in (catalog.catalog_backfill, catalog_stream.stream_catalog_archives):
        assert [(r.archive_id, r.feed, r.member, r.line_no, r.fields) for r in job(spark, tables_dir).collect()] == expected
    assert {r.file_id for r in imports.landed_file_checks(spark, tables_dir).collect() if r.ok} == {1}


@pytest.mark.parametrize("newest,lines", [(GOOD, 1), (BAD_DECOY, 0), (bytes(ENCRYPTED), 0)])
def test_the_newest_archive_is_staged_if_it_is_sound(spark, tables_dir, newest, lines):
    landed(spark, tables_dir, {1: GOOD, 2: newest}, "Catalogs", "RUSH_Catalogs_2024_01_0{}.zip")
    assert catalog.ingest_catalog(spark, tables_dir).count() == lines


def test_documents_are_utf8_whatever_they_declare(spark, tables_dir):
    row = "<Buyers><row><BuyerID>{}</BuyerID><addrCity>Київ</addrCity></row></Buyers>"
    heads = {1: "", 2: '<?xml version="1.0" encoding="windows-1251"?>', 3: '<?xml version="1.0" encoding="shift_jis"?>',
             4: '<?xml version="1.0" encoding="made-up"?>', 5: "<oops>"}
    landed(spark, tables_dir, {i: (h + row.format(i)).encode() for i, h in heads.items()}, "Files", "buyers{}.xml")
    write_table(spark, tables_dir, "ref_codes", [(1, "city", None, "Львів")], "id bigint, kind string, code string, name string")
    staged = buyers.stage_buyers(spark, tables_dir).collect()
    assert sorted((r.member_id_pl, r.city) for r in staged) == [(str(i), "Київ") for i in range(1, 5)]
    checks = {r.file_id: r.readable for r in imports.landed_file_checks(spark, tables_dir).collect()}
    assert checks == {1: True, 2: True, 3: True, 4: True, 5: False}


def test_empty_fields_never_replace_a_contacts_values(spark, tables_dir):
    document = ("<Buyers><row><BuyerID>7</BuyerID><lastName> Петро </lastName><firstName></firstName><middleName> </middleName>"
                "<email></email><cardNum> 12 </cardNum></row><row><BuyerID>8</BuyerID><lastName/><email>a@b</email></row></Buyers>")
    landed(spark, tables_dir, {1: document.encode()}, "Files", "buyers{}.xml")
    contacts = [(1, "Old", "old@mail", "99", "7"), (2, "Kept", None, None, "8")]
    write_table(spark, tables_dir, "contacts", contacts, "id bigint, name string, email string, number_active_card string, member_id string")
    buyers.merge_buyers_into_contacts(spark, tables_dir)
    runs = glob.glob(work_root(spark).removeprefix("file:") + "/merge_buyers_into_contacts/*/contacts")
    newest = max(runs, key=os.path.getmtime)
    got = sorted((r.id, r.name, r.email, r.number_active_card) for r in spark.read.parquet(newest).collect())
    assert got == [(1, "Петро", "old@mail", "12"), (2, "Kept", "a@b", None)]
