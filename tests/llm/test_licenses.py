import os

import pytest
from pyspark.sql import functions as F

from crmflow.llm.licenses import AS_IS_BSD, AS_IS_ISC, GRANT_BSD, GRANT_ISC, KNOWN_TEXTS, NAMES_BSD, ZLIB, document_licenses, license_scan, unit_digests

MIT = KNOWN_TEXTS[0][1]


def test_odd_rows(spark, make_docs):
    rows = [(1, None), (2, ""), (3, "...\n"), (4, "Copyright (c) 2020 Made-up Person\n\n" + MIT.upper().replace('"', "'")),
            (5, "Some text.\nReleased under the MIT licence!\n  this work is licensed under CC BY-NC 4.0"), (6, MIT + " But not for you."),
            (7, "licensed under GPL"), (8, "x " * 100_000 + "\n" * 5000), (5, "twice"), (5, "twice"),
            (9, "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License.")]
    docs = make_docs(rows).selectExpr("*", "1 as digest", "2 as unit", "3 as license", "4 as place")
    found = sorted(license_scan(docs).collect(), key=lambda r: (r.doc_id, r.digest or ""))
    assert len(found) == len(rows)
    assert [r.doc_id for r in found if r.digest is None] == [1, 2, 3]
    assert {(r.doc_id, r.text_license) for r in found if r.text_license} == {(4, "MIT"), (9, "CC-BY-NC-4.0")}
    assert {r.doc_id: r.notices for r in found if r.notices} == {5: ["CC-BY-NC-4.0", "MIT"], 9: ["CC-BY-NC-4.0"]}
    assert license_scan(docs.limit(0)).collect() == []


def test_licence_files_with_their_titles(spark, make_docs):
    owner = "Copyright (c) 2020 Made-up Person"
    isc = f"{GRANT_ISC}, provided that the above copyright notice and this permission notice appear in all copies.\n\n{AS_IS_ISC}"
    bsd = f"{GRANT_BSD}\n\n{NAMES_BSD}\n\n{AS_IS_BSD}"
    files = [("MIT", f"MIT License\n\n{owner}\n\n{MIT}"), ("MIT", f"The MIT License (MIT)\n\n{owner}\n\n{MIT}"),
             ("ISC", f"ISC License\n\n{owner}\n\n{isc}"), ("BSD-3-Clause", f"BSD 3-Clause License\n\n{owner}\nAll rights reserved.\n\n{bsd}"),
             ("BSD-3-Clause", f"{owner}\n\n" + bsd.replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")),
             ("Zlib", f"zlib License\n\n{owner}\n\n{ZLIB}"), (None, "MIT License"), (None, f"MIT License\n\n{MIT}\n\nBut not for you.")]
    found = license_scan(make_docs([(i, text) for i, (_, text) in enumerate(files)])).collect()
    assert {r.doc_id: r.text_license for r in found} == {i: name for i, (name, _) in enumerate(files)}
    header = '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance.\nimport os'
    assert [r.notices for r in license_scan(make_docs([(1, header)])).collect()] == [["Apache-2.0"]]


PUBLISHED = "/usr/share/common-licenses"


@pytest.mark.skipif(not os.path.isdir(PUBLISHED), reason="needs the licence texts of a Debian system")
def test_long_licences_as_published(spark, make_docs):
    files = {"Apache-2.0": "Apache-2.0", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only",
             "LGPL-2.1": "LGPL-2.1-only", "LGPL-3": "LGPL-3.0-only"}
    texts = []
    for name in files:
        with open(f"{PUBLISHED}/{name}", encoding="utf-8") as file:
            texts.append(file.read())
    found = license_scan(make_docs(list(enumerate(texts)))).collect()
    assert [r.text_license for r in sorted(found, key=lambda r: r.doc_id)] == list(files.values())


def test_known_texts_stay_apart(spark):
    table = spark.createDataFrame(KNOWN_TEXTS, "license string, text string")
    table = table.select("license", unit_digests(F.col("text"))[0].alias("unit"))
    assert table.groupBy("unit").agg(F.count_distinct("license").alias("n")).filter("n > 1").count() == 0


def test_whole_table(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet").collect()
    names = {"Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Released under the MIT License.": "MIT",
             "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
             "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only"}
    expected = sorted((d.doc_id, sorted({names[line] for line in d.text.split("\n") if line in names})) for d in docs)
    assert sorted((r.doc_id, r.notices) for r in document_licenses(spark, tables).collect()) == expected
    assert any(notices for _, notices in expected)
