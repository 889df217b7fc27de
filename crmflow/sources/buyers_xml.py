"""Buyer XML documents stored as blobs: cleaning and shredding.

A document is ``<Buyers><row>...</row>...</Buyers>`` with 25 elements per
row.  Partners' exports contain the escaped control character ``&#x03;``,
which no XML parser accepts, so it is removed from the text first.

Shredding runs per document with Python's standard XML parser inside
``mapInPandas``: element names match case-sensitively, the first of repeated
elements wins, an absent element gives null and an empty one ``''``, values
keep surrounding white space and leading zeros and are cut to 250
characters.  A document that does not parse is set aside (reported with its
error) without stopping the others.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL_ESCAPE = "&#x03;"
ROOT_TAG = "Buyers"
ROW_TAG = "row"
VALUE_WIDTH = 250

# Element -> staging column, in staging-table order.  The consent fields
# sendEmailKM and sendSMSlKM fill acceptance_sms_km and acceptance_email_km
# respectively: the staging table has them crossed, and callers may pass
# their own map.
BUYER_FIELDS = [
    ("BuyerID", "member_id_pl"),
    ("lastName", "surname"),
    ("firstName", "given_name"),
    ("middleName", "middle_name"),
    ("sex", "gender"),
    ("birthDate", "birthday"),
    ("cellphone", "phone"),
    ("email", "email"),
    ("addrCity", "city"),
    ("addrStreet", "street"),
    ("addrBuilding", "house"),
    ("addrHousing", "corps"),
    ("addrFlat", "apartment"),
    ("cardNum", "number_acting_card"),
    ("spendAllowed", "status_writeoff_bonuses"),
    ("state", "status_card"),
    ("dateRegistered", "date_registration_card"),
    ("CardType", "card_type"),
    ("activeBalance", "balance_trade"),
    ("sendEmail", "acceptance_email_pl"),
    ("sendSMS", "acceptance_sms_pl"),
    ("KM", "symptom_participation_club"),
    ("sendEmailKM", "acceptance_sms_km"),
    ("sendSMSlKM", "acceptance_email_km"),
    ("BalansPurse", "wallet_balance"),
]
STAGING_COLUMNS = [c for _, c in BUYER_FIELDS]


def clean_blob_text(content) -> object:
    """Decode a blob as UTF-8 and remove every ``&#x03;``; nothing else changes."""
    from crmflow.sources.landed import decode_utf8

    return F.replace(decode_utf8(content), F.lit(CONTROL_ESCAPE), F.lit(""))


def read_buyer_blobs(files: DataFrame) -> DataFrame:
    """``(file_id, file_name, text)`` of every buyer document."""
    return files.select("file_id", "file_name", clean_blob_text(F.col("content")).alias("text"))


def parse_document(text: str) -> ET.Element:
    """Parse a document as UTF-8, whatever encoding its first line declares."""
    return ET.fromstring(text.encode("utf-8"), ET.XMLParser(encoding="utf-8"))


def document_is_well_formed(text: str) -> bool:
    try:
        parse_document(text)
        return True
    except ET.ParseError:
        return False


def _value(elem: ET.Element | None) -> str | None:
    if elem is None:
        return None
    return "".join(elem.itertext())[:VALUE_WIDTH]


def shred_document(text: str, fields: list[tuple[str, str]] = BUYER_FIELDS) -> list[tuple]:
    """``(row_no, value...)`` for every row under the root; raises ``ET.ParseError`` on bad XML."""
    root = parse_document(text)
    if root.tag != ROOT_TAG:
        return []
    out = []
    for n, row in enumerate(root.findall(ROW_TAG), start=1):
        out.append((n, *[_value(row.find(tag)) for tag, _ in fields]))
    return out


def _shred_batches(batches: Iterator[pd.DataFrame], fields: list[tuple[str, str]]) -> Iterator[pd.DataFrame]:
    # One output frame per document, so only one document's rows are held at a time.
    cols = ["file_id", "row_no", *[c for _, c in fields], "error"]
    for batch in batches:
        for fid, text in zip(batch["file_id"], batch["text"]):
            try:
                rows = [(fid, *r, None) for r in shred_document(text, fields)]
            except ET.ParseError as err:
                rows = [(fid, None, *([None] * len(fields)), f"ParseError: {err}")]
            if rows:
                yield pd.DataFrame(rows, columns=cols)


def shred_buyers(docs: DataFrame, fields: list[tuple[str, str]] = BUYER_FIELDS) -> DataFrame:
    """Shred ``(file_id, text)`` documents into staging rows plus an ``error`` column.

    Rows with a non-null ``error`` stand for documents that did not parse
    (``row_no`` and the fields are null); ``staged_rows`` and
    ``rejected_documents`` split them.
    """
    schema = "file_id bigint, row_no int, " + ", ".join(f"{c} string" for _, c in fields) + ", error string"
    return docs.select("file_id", "text").mapInPandas(lambda it: _shred_batches(it, fields), schema)


def staged_rows(shredded: DataFrame) -> DataFrame:
    return shredded.filter(F.col("error").isNull()).drop("error")


def rejected_documents(shredded: DataFrame) -> DataFrame:
    return shredded.filter(F.col("error").isNotNull()).select("file_id", "error")
