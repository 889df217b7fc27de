"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmflow.llm.gray_index import GrayIndex, smallest_linked
from crmflow.llm.texts import KEPT, map_texts, named
from crmflow.operators.components import connected_components
from crmflow.session import materialize, read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Fingerprints that one index is built over, unless a single group has more.
INDEX_ROWS = 200_000
#: A group of fingerprints with a common part is split by further parts above this size.
GROUP_ROWS = 20_000

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII white space.  A bit is set if it
    is set in more than half of the shingles' XXH64 hashes.  A text of fewer
    words is one shingle; a text without words, or null, gives zero.
    """
    import xxhash

    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    total, n = np.zeros(64, dtype=np.int64), len(last)
    for at in range(0, n, 1 << 15):
        hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(starts[at : at + (1 << 15)].tolist(), last[at : at + (1 << 15)])],
                          dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += np.add.reduce(bits, axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, keep: list[str] | None = None) -> DataFrame:
    """``kept`` (the columns ``keep``) and ``bits``, the fingerprint as a signed long, for every row."""
    def make():
        return lambda texts: [np.array([fingerprint(t, shingle) for t in texts.to_pylist()], dtype=np.uint64).view(np.int64)]

    return map_texts(docs, make, [T.StructField("bits", T.LongType())], keep or ["doc_id"])


def gray_rank(bits):
    """Place of a bit pattern in Gray order."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def part_masks(free: int, n_parts: int) -> list[int]:
    """Cut the set bits of ``free`` into ``n_parts`` masks of nearly equal size."""
    places = [i for i in range(64) if free >> i & 1]
    cuts = [len(places) * i // n_parts for i in range(n_parts + 1)]
    return [sum(1 << i for i in places[a:b]) for a, b in zip(cuts, cuts[1:])]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def grouped_by_part(prints: DataFrame, max_bits: int, group_rows: int) -> DataFrame:
    """Copy each fingerprint into the groups in which its near ones are found.

    Fingerprints that differ in at most ``max_bits`` places agree on one of
    ``max_bits + 1`` parts.  A group that agrees on a part and is still large is
    split in the same way by the bits that are left, so no pair is lost.
    Returns ``bits``, ``mask`` (the bits agreed on) and ``shared`` (their values).
    """
    def split(rows: DataFrame, mask: int) -> DataFrame:
        masks = [mask | m for m in part_masks(~mask & (1 << 64) - 1, max_bits + 1)]
        keyed = rows.select("bits", F.explode(F.array(*[F.lit(signed(m)) for m in masks])).alias("mask"))
        return keyed.withColumn("shared", F.col("bits").bitwiseAND(F.col("mask")))

    small, pending = [], [(split(prints, 0), 0)]
    while pending:
        rows, depth = pending.pop()
        sizes = rows.groupBy("mask", "shared").count().filter(F.col("count") > group_rows)
        large = materialize(sizes, "simhash", "large-groups") if depth < 2 else None
        masks = [r.mask for r in large.select("mask").distinct().collect()] if large is not None else []
        if not masks:  # at most as many masks as there are parts
            small.append(rows)
            continue
        small.append(rows.join(large, ["mask", "shared"], "left_anti"))
        hot = rows.join(large, ["mask", "shared"], "left_semi")
        pending += [(split(hot.filter(F.col("mask") == m), m & (1 << 64) - 1), depth + 1) for m in masks]
    out = small[0]
    for rows in small[1:]:
        out = out.unionByName(rows)
    return out


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Link distinct fingerprints (``bits``) that differ in at most ``max_bits`` places.

    Returns ``a`` and ``b``, a > b.  Each indexed group gives every fingerprint
    only the smallest one it is linked to there, directly or through others, so
    there are never more links than rows; their components are exact.
    """
    def link(batches):
        held: list[np.ndarray] = []

        def search(rows: np.ndarray):
            group = np.cumsum(np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])
            values = rows[:, 2]
            index = GrayIndex(values.view(np.uint64), group)
            label = smallest_linked(len(values), index.near_pairs(max_bits))
            linked = np.flatnonzero(label != np.arange(len(label)))
            a, b = values[linked], values[label[linked]]
            return pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["a", "b"])

        for batch in batches:
            held.append(np.column_stack([batch.column(i).to_numpy() for i in range(3)]))
            if sum(map(len, held)) >= INDEX_ROWS:
                rows = np.concatenate(held)
                last = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))
                cut = last[-1] + 1 if len(last) else 0  # the last group may go on in the next batch
                if cut:
                    yield search(rows[:cut])
                held = [rows[cut:]]
        if held and sum(map(len, held)):
            yield search(np.concatenate(held))

    groups = grouped_by_part(prints, max_bits, group_rows)
    ordered = (groups.repartition("mask", "shared")
               .sortWithinPartitions("mask", "shared", gray_rank(F.col("bits").bitwiseAND(F.bitwise_not("mask")))))
    return ordered.select("mask", "shared", "bits").mapInArrow(link, "a long, b long").distinct()


def fingerprint_groups(docs: DataFrame, shingle: int, max_bits: int, group_rows: int = GROUP_ROWS) -> tuple[DataFrame, DataFrame]:
    """``doc_id`` and ``bits`` of every row, and for all distinct ``bits`` their ``root`` and ``component_id``.

    Each component has a ``root`` of its own; two can share a ``component_id``
    if rows with different texts repeat a ``doc_id``.
    """
    prints = materialize(with_fingerprints(docs, shingle).select(F.col(f"{KEPT}.doc_id").alias("doc_id"), "bits"), "simhash", "prints")
    owners = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("first_doc")), "simhash", "owners")
    roots = connected_components(near_links(owners.select("bits"), max_bits, group_rows))
    rooted = owners.join(roots, owners.bits == roots.a, "left").select("bits", "first_doc", F.coalesce("b", "bits").alias("root"))
    rooted = materialize(rooted, "simhash", "rooted")
    linked = roots.select(F.explode(F.array("a", "b")).alias("bits")).distinct()
    least = materialize(rooted.join(linked, "bits", "left_semi").groupBy("root").agg(F.min("first_doc").alias("least")), "simhash", "least")
    groups = rooted.join(least, "root", "left").select("bits", "root", F.coalesce("least", "first_doc").alias("component_id"))
    return prints, materialize(groups, "simhash", "groups")


def simhash_components(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                       group_rows: int = GROUP_ROWS) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``bits`` and ``component_id``, the smallest ``doc_id`` reachable over any
    number of links.  Null and empty texts share fingerprint zero and are
    linked like any other; rows that repeat a ``doc_id`` each keep their own
    fingerprint.  A null ``doc_id`` never becomes a ``component_id`` unless the
    whole group has no other.
    """
    prints, groups = fingerprint_groups(docs, shingle, max_bits, group_rows)
    return prints.join(groups, "bits").select("doc_id", "bits", "component_id")


def one_per_component(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one row of each group of near-duplicates, with all columns of ``docs``.

    It is the row whose ``doc_id`` is the smallest of its group.  Where rows of
    the group repeat that id, the one with the smallest hash stays.  Rows that
    share a ``doc_id`` but not a group are judged apart.  Rows with a null
    ``doc_id`` stay.
    """
    prints, groups = fingerprint_groups(docs, shingle, max_bits)
    found = materialize(prints.filter("doc_id is not null").join(groups, "bits").groupBy("doc_id").agg(
        F.max(F.col("component_id") == F.col("doc_id")).alias("first"), (F.count("*") > 1).alias("repeated")), "simhash", "verdicts")
    judged = found.filter(~F.col("first") | F.col("repeated")).select(
        F.col("doc_id").alias("judged_id"), F.when(F.col("first"), "repeated").otherwise("dropped").alias("verdict"))
    # Whole documents are shuffled here, once, at every size of the input.
    rows = docs.select(F.struct(*map(named, docs.columns)).alias(KEPT)).join(
        judged.hint("merge"), F.col(f"{KEPT}.doc_id") == F.col("judged_id"), "left")
    single = rows.filter("verdict is null").select(f"{KEPT}.*")
    if judged.filter("verdict = 'repeated'").isEmpty():
        return single
    repeated = with_fingerprints(rows.filter("verdict = 'repeated'").select(f"{KEPT}.*"), shingle, docs.columns)
    repeated = (repeated.join(groups, "bits").filter(F.col(f"{KEPT}.doc_id") == F.col("component_id"))
                .groupBy("root").agg(F.min_by(KEPT, F.xxhash64(KEPT)).alias("row")).select("row.*"))
    return single.unionByName(repeated)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents by near-equal SimHash fingerprints."""
    found = simhash_components(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
