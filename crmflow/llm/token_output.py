"""Tokenise documents and store their ids for random access."""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmflow.llm.texts import named, worker_local
from crmflow.llm.token_codes import PackedIds, pack_ids
from crmflow.session import new_run_folder, read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
#: A byte-level BPE never joins a word with the white space behind it, so a word and the white space before it
#: encode independently of the rest.
PIECES = re.compile(r"\s*\S+|\s+")
#: Texts in which white space is next to white space, or last, are cut by PIECES, as are those with the mark below; all
#: others are cut at each space and line end.
SPACE = r"[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]"
SPACED_OUT = rf"{SPACE}{SPACE}|{SPACE}\z|\x02"
#: A token also ends between a letter and punctuation other than an apostrophe; cutting there leaves fewer different
#: pieces.  The mark says that no space stood at the cut.
BEFORE_PUNCTUATION, MARKED = r"([A-Za-zÀ-ÖØ-öø-ÿ])([!-&(-/:-@\[-`{-~])", "\\1 \x02\\2"
TEXTS = 1000
SEGMENT_IDS = 1 << 20
CACHED_PIECES = 200_000

SEGMENT_SCHEMA = "part int, first_id long, n_ids long, doc_ids array<long>, doc_ends array<long>, codes binary"


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces seen before.

    It forgets pieces that have not come up while ``CACHED_PIECES`` others were
    new; that changes the time taken, never the ids.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # A text that has the name of an added token, such as <|endoftext|>, is encoded whole: the name has an id of its own.
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as little-endian unsigned 32-bit integers."""
        if len(self.known) > CACHED_PIECES:
            self.known, self.older = {}, self.known
        known, older, new = self.known, self.older, []
        for piece in pieces:
            if piece not in known:
                if piece in older:
                    known[piece] = older[piece]
                else:
                    new.append(piece)
        for at in range(0, len(new), 4096):
            some = new[at : at + 4096]
            for piece, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                known[piece] = array("I", found.ids).tobytes()
        return [known[p] for p in pieces]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, in the same form; no text is null."""
        marked = pc.replace_substring_regex(texts, BEFORE_PUNCTUATION, MARKED)
        parts = pc.split_pattern(pc.replace_substring(marked, "\n", " \n"), " ")
        words = parts.values.dictionary_encode()
        index, bounds = words.indices.to_numpy().astype(np.int64), parts.offsets.to_numpy()
        names = words.dictionary.to_pylist()
        # Every part but a text's first has lost the space before it, unless a line end or a mark stands there.
        first = index[bounds[:-1]]
        heads, place = np.unique(first, return_inverse=True)
        index[bounds[:-1]] = len(names) + place
        found = self.encode_pieces([n if n[:1] == "\n" else n[1:] if n[:1] == "\x02" else " " + n for n in names]
                                   + [names[i] for i in heads.tolist()])
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts, taken = np.cumsum(sizes) - sizes, sizes[index]
        ends = np.cumsum(taken)
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(starts[index] - ends + taken, taken) + np.arange(ends[-1])]
        cuts = np.r_[0, ends][bounds].tolist()
        out = [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
        for i in pc.indices_nonzero(pc.match_substring_regex(texts, SPACED_OUT)).to_pylist():
            out[i] = b"".join(self.encode_pieces(PIECES.findall(texts[i].as_py())))
        for name in self.added:
            for i in pc.indices_nonzero(pc.match_substring(texts, name)).to_pylist():
                out[i] = array("I", self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids).tobytes()
        return out


def write_token_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text and write the ids, in ascending ``doc_id`` order, to ``path``.

    ``tokenizer`` is a file of the tokenizers library that each executor can
    read.  Each document's ids are followed by ``end_id``; a null or empty text
    has only that.  Rows that share a ``doc_id`` are ordered by their text; a
    null ``doc_id`` comes first.

    The output is a Parquet folder with one row per segment of about a million
    ids: ``part`` (number of the id range), ``first_id`` (ids of the part before
    it), ``doc_ids``, ``doc_ends`` (where each document ends in the segment) and
    ``codes``, the packed ids.  Spark's committer makes the write safe to retry.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = worker_local("piece_encoder_" + tokenizer, lambda: PieceEncoder(tokenizer))
        part = TaskContext.get().partitionId()
        ids, lengths, doc_ids, first = [], [], [], 0

        def segment():
            ends = np.cumsum(lengths)
            codes = pack_ids(np.frombuffer(b"".join(ids), "<u4"))
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([int(ends[-1])], pa.int64()),
                pa.array([doc_ids], pa.list_(pa.int64())), pa.array([ends.tolist()], pa.list_(pa.int64())),
                pa.array([codes], pa.binary()),
            ], names=["part", "first_id", "n_ids", "doc_ids", "doc_ends", "codes"])

        pending = 0
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), pc.fill_null(batch.column(1), "")
            for at in range(0, len(keys), TEXTS):
                for key, own in zip(keys[at : at + TEXTS], encoder.encode(texts.slice(at, TEXTS))):
                    ids.append(own + end)
                    lengths.append(len(own) // 4 + 1)
                    doc_ids.append(key)
                    pending += lengths[-1]
                    if pending >= SEGMENT_IDS:
                        yield segment()
                        first += pending
                        ids, lengths, doc_ids, pending = [], [], [], 0
        if doc_ids:
            yield segment()

    ordered = (docs.select(named("doc_id").cast("long").alias("doc_id"), named("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(encode, SEGMENT_SCHEMA).write.parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read documents back from a folder of :func:`write_token_ids`.

    Returns ``doc_id``, ``start`` (ids of all documents before it) and ``ids``
    (binary, little-endian unsigned 32-bit integers, the end id included).
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    parts = (segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                packed, start = PackedIds(row["codes"]), 0
                doc_ids, ends = row["doc_ids"], row["doc_ends"]
                for at in range(0, len(ends), 512):
                    starts = [start, *ends[at : at + 511]][: len(ends[at : at + 512])]
                    run = packed.read(start, ends[min(at + 512, len(ends)) - 1]).astype("<u4").tobytes()
                    ids = [run[4 * (a - start) : 4 * (b - start)] for a, b in zip(starts, ends[at : at + 512])]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([row["part"]] * len(ids), pa.int32()), pa.array(doc_ids[at : at + 512], pa.int64()),
                        pa.array([row["first_id"] + a for a in starts], pa.int64()), pa.array(ids, pa.binary()),
                    ], names=["part", "doc_id", "start_in_part", "ids"])
                    start = ends[min(at + 512, len(ends)) - 1]

    docs = segments.select("part", "first_id", "doc_ids", "doc_ends", "codes").mapInArrow(
        decode, "part int, doc_id long, start_in_part long, ids binary")
    return (docs.join(F.broadcast(parts), "part")  # as many rows as the write had tasks
            .select("doc_id", (F.col("start_in_part") + F.col("before")).alias("start"), "ids"))


def token_id_digests(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Encode, write and read back ``docs``: per document its place, length and checksum in the files.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    path = new_run_folder(spark, "token-ids")
    write_token_ids(docs, path, tokenizer, end_id)
    return read_token_ids(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the token ids of every document and report each one's place in the files."""
    return token_id_digests(spark, read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
