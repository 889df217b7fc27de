"""Fingerprints of documents from their Lempel-Ziv phrases.

A text is cut into phrases as a dictionary compressor would: each phrase is
the shortest piece not seen before.  Texts that share phrases would compress
well together, so the overlap of two phrase sets measures likeness; short
signatures of minimum hashes estimate that overlap.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmflow.llm.texts import map_texts

#: Hash bins of a signature; the estimate's standard error is below 1 / (2 * sqrt(BINS)).
BINS = 128
BIN_SHIFT = np.uint64(57)
HEX = 4
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def phrase_ends(text: str) -> list[int]:
    """Where each phrase ends.  A last piece that is known already is a phrase as well."""
    known, piece = {}, ""
    for character in text:
        piece += character
        if piece not in known:
            known[piece] = None
            piece = ""
    ends = list(accumulate(map(len, known)))
    return [*ends, len(text)] if piece else ends


class Fingerprinter:
    """Makes fingerprints; keeps the powers that the phrase hashes need."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def powers(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """At least ``n`` powers of ``BASE`` and of its inverse, modulo 2**64."""
        if len(self.up) < n:
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                out = np.full(2 * n, base, dtype=np.uint64)
                out[0] = 1
                setattr(self, name, np.multiply.accumulate(out))
        return self.up, self.down

    def phrase_hashes(self, text: str) -> np.ndarray:
        """A 64-bit hash of each phrase's characters, the same wherever the phrase stands."""
        stops = np.array(phrase_ends(text))
        starts = np.r_[0, stops[:-1]]
        up, down = self.powers(len(text))
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4") * np.uint64(0xD6E8FEB86659FD93)
        codes ^= codes >> np.uint64(32)
        codes *= up[: len(codes)]
        mixed = np.add.reduceat(codes, starts) * down[starts]
        for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
            mixed = (mixed ^ (mixed >> np.uint64(33))) * np.uint64(factor)
        return mixed ^ (mixed >> np.uint64(33))

    def fingerprint(self, text: str | None) -> str:
        """Signature of a text: for each bin of hashes the lowest one's next 16 bits, in hexadecimal.

        An empty bin takes the value of the next one that is not, changed by how
        far away that is.  Null and empty texts have no phrases and an empty
        fingerprint.
        """
        if not text:
            return ""
        hashes = np.sort(self.phrase_hashes(text))
        first = np.searchsorted(hashes, np.arange(BINS, dtype=np.uint64) << BIN_SHIFT)
        filled = np.flatnonzero(np.diff(np.r_[first, len(hashes)]))
        after = filled[np.searchsorted(filled, np.arange(BINS)) % len(filled)]
        away = (after - np.arange(BINS)) % BINS
        values = (hashes[first[after]] >> np.uint64(41)).astype(np.int64) + away * 0x2F35
        return (values & 0xFFFF).astype(">u2").tobytes().hex()


def with_fingerprints(docs: DataFrame, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """``kept`` (the columns ``keep``) and ``fingerprint`` of the whole of column ``text`` for every row."""
    def make():
        fingerprint = Fingerprinter().fingerprint
        return lambda texts: [list(map(fingerprint, texts.to_pylist()))]

    return map_texts(docs, make, [T.StructField("fingerprint", T.StringType())], keep or ["doc_id"], text)


def compare(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal bins; two texts without phrases are alike, one without is like no other."""
    out = (a == b).to_numpy(dtype=float)
    rows = np.flatnonzero((a.str.len() == BINS * HEX) & (b.str.len() == BINS * HEX))
    if len(rows):
        left, right = (np.frombuffer("".join(x.iloc[rows]).encode(), "<u4").reshape(-1, BINS) for x in (a, b))
        out[rows] = (left == right).mean(axis=1)
    return pd.Series(out)


def likeness(a: str, b: str) -> Column:
    """How alike two fingerprint columns are, from 0 to 1."""
    return F.pandas_udf(compare, "double")(F.coalesce(F.col(a), F.lit("")), F.coalesce(F.col(b), F.lit("")))
