"""Find secrets in documents: passwords, access ids, hexadecimal keys, private keys and signed tokens.

Some kinds are told by their looks alone.  Private keys and signed tokens are
only reported once they have been decoded and their structure holds
(:mod:`crmflow.llm.key_formats`).
"""

from __future__ import annotations

import base64
import re

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmflow.llm.key_formats import OPENSSH_MAGIC, is_der_key, is_signed_token, openssh_key_length, record_length
from crmflow.llm.texts import KEPT, map_texts
from crmflow.session import read_table

#: Kinds told by their looks: what to look for, which group counts, and how many characters it needs.
PLAIN = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE),
               2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
#: Kinds that are decoded first.
DECODED = ("private_key", "signed_token")
#: What a text must hold to be worth a search for each kind; these run over all texts at once.
HINTS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]""",
    "access": r"AKIA[A-Z0-9]{14}",
    "hex": r"[0-9a-f]{16}",
    "private_key": r"M[A-P][A-Za-z0-9+/]{18}|b3BlbnNzaC1rZXkt|30[2-8][0-9A-Fa-f]{17}|6[Ff]70656[Ee]7373682[Dd]",
    "signed_token": r"ey[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+\.",
}
#: Where a private key can begin: a DER sequence or OpenSSH's magic word, in base64 or hexadecimal.
BASE64_KEY = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\n))(?:M[A-P](?=[A-Za-z0-9+/]{18})|b3BlbnNzaC1rZXkt)")
HEX_KEY = re.compile(r"(?<![A-Za-z0-9])(?:30[2-8]|6f70656e7373682d)[0-9a-f]{17,}(?![A-Za-z0-9])", re.ASCII | re.IGNORECASE)
#: Base64 is often broken into lines; in configuration files and JSON the line ends may be spaces or written as \n.
BASE64_LINE = re.compile(r"[A-Za-z0-9+/]+")
LINE_BREAK = re.compile(r"(?:\s|\\r|\\n)+")
#: A key is never longer than this many bytes; a 16,384-bit RSA key has about 9,500.
KEY_BYTES = 1 << 16
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_.-])(ey[A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)(?![A-Za-z0-9_-]|\.[A-Za-z0-9_-])")

Span = tuple[str, int, int]  # kind, start, end


def key_length(data: bytes) -> int | None:
    """Bytes of the private key that ``data`` begins with, or None."""
    if data.startswith(OPENSSH_MAGIC):
        return openssh_key_length(data)
    place = record_length(data)
    return place[1] if place and place[1] <= len(data) and is_der_key(data[: place[1]]) else None


def base64_run(text: str, start: int, wanted: int) -> tuple[str, list[tuple[int, int]]]:
    """Up to ``wanted`` base64 characters from ``start`` on, over line breaks, and the places of their lines."""
    lines, held, at = [], 0, start
    while held < wanted and (line := BASE64_LINE.match(text, at)):
        end = min(line.end(), line.start() + wanted - held)
        lines.append((line.start(), end))
        held += end - line.start()
        gap = LINE_BREAK.match(text, line.end())
        if not gap:
            break
        at = gap.end()
    return "".join(text[a:b] for a, b in lines), lines


def base64_keys(text: str) -> list[tuple[int, int]]:
    """Places of private keys written in base64."""
    found, at = [], 0
    while begin := BASE64_KEY.search(text, at):
        start = at = begin.start()
        at += 1
        wanted = KEY_BYTES * 4 // 3
        if text[start] == "M":  # the record says how long it is
            head, _ = base64_run(text, start, 8)
            place = record_length(base64.b64decode(head)) if len(head) == 8 else None
            if place is None or place[1] > KEY_BYTES:
                continue
            wanted = -(-place[1] * 4 // 3)
        run, lines = base64_run(text, start, wanted)
        size = key_length(base64.b64decode(run + "=" * (-len(run) % 4) if len(run) % 4 != 1 else run[:-1]))
        if size is None:
            continue
        left = -(-size * 4 // 3)
        for a, b in lines:
            end = min(b, a + left)
            left -= end - a
            if not left:
                break
        while text.startswith("=", end):
            end += 1
        found.append((start, end))
        at = end
    return found


def hex_keys(text: str) -> list[tuple[int, int]]:
    """Places of private keys written in hexadecimal digits."""
    found = []
    for run in HEX_KEY.finditer(text):
        size = key_length(bytes.fromhex(run[0][: len(run[0]) // 2 * 2]))
        if size is not None:
            found.append((run.start(), run.start() + 2 * size))
    return found


def spans_of(text: str, kinds=(*PLAIN, *DECODED)) -> list[Span]:
    """All secrets of some kinds in a text, by where they start, then in the order of the kinds."""
    found = []
    for kind in kinds:
        if kind in PLAIN:
            pattern, group, least = PLAIN[kind]
            places = [m.span() for m in pattern.finditer(text) if len(m[group]) >= least]
        elif kind == "private_key":
            places = base64_keys(text) + hex_keys(text)
        else:
            places = [m.span() for m in SIGNED_TOKEN.finditer(text) if is_signed_token(*m.groups())]
        found += [(kind, *place) for place in places]
    order = {kind: i for i, kind in enumerate((*PLAIN, *DECODED))}
    return sorted(found, key=lambda span: (span[1], order[span[0]], span[2]))


def find_secrets(docs: DataFrame, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Secrets in the whole of every text: ``kept`` (the columns ``keep``) and ``spans``.

    ``spans`` is an array of ``kind``, ``start`` and ``end`` (characters, end
    exclusive), by start.  Spans of different kinds can overlap.  Null and empty
    texts have none; repeated rows are each searched.
    """
    def make():
        def run(texts):
            hints = {kind: pc.fill_null(pc.match_substring_regex(texts, hint), False).to_pylist() for kind, hint in HINTS.items()}
            found = []
            for i, likely in enumerate(zip(*hints.values())):
                kinds = [kind for kind, hit in zip(hints, likely) if hit]
                found.append([dict(zip(("kind", "start", "end"), s)) for s in spans_of(texts[i].as_py(), kinds)] if kinds else [])
            return [found]
        return run

    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    return map_texts(docs, make, [T.StructField("spans", T.ArrayType(span))], keep or ["doc_id"], text)


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the secrets of all documents: how many of each plain kind, a digest of their places, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    plain = F.filter("spans", lambda s: s.kind.isin(*PLAIN))
    return found.select(f"{KEPT}.doc_id", *map(count_of, PLAIN), F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
