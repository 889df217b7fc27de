"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers spell out the same bytes, so their tokens are compared by where
they end.  Places where both have an end cut a text into groups; the two tokens
that end there are linked.  How often two ids are linked in the whole corpus
tells how well they correspond.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmflow.llm.texts import KEPT, map_texts, named, slices, worker_local
from crmflow.session import materialize, read_table

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Neither tokenizer joins what stands before a space with the space, so texts are cut there and each piece is aligned once.
#: A space on its own is no piece, as the second tokenizer makes nothing of an empty text.
CUT = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
#: Texts with white space next to a space, or first or last, are cut by CUT, all others at each space.
SPACE = r"[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]"
SPACED_OUT = rf"{SPACE} |\A{SPACE}|{SPACE}\z"
#: How much one worker remembers of the pieces it has aligned: their characters, and ``PIECE_COST`` for each.
KNOWN, PIECE_COST = 4_000_000, 50
TEXTS, NEW_PIECES = 500, 4096


def byte_level_alphabet() -> dict[str, int]:
    """The character that byte-level tokenizers write for each byte: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def common_ends(ends_a: list[int], ends_b: list[int]) -> tuple[list[int], list[int]]:
    """How many tokens of each list come up to each end that both have, in order."""
    place_a, place_b = (dict(zip(ends, range(1, len(ends) + 1))) for ends in (ends_a, ends_b))
    common = sorted(place_a.keys() & place_b.keys())
    return [place_a[end] for end in common], [place_b[end] for end in common]


class Aligner:
    """Aligns texts piece by piece and remembers the pieces seen.

    Every distinct piece gets a number, found by the piece without the space it
    begins with.  ``n_a``, ``n_b``, ``n_groups`` and ``rendered`` hold what is
    known of each; ``links`` holds the linked ids of all pieces, the first in the
    upper half of a number, and ``link_ends`` where each piece's links end.
    """

    def __init__(self, byte_level: str, pieces: str):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True  # their names in a text are plain text
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        alphabet = byte_level_alphabet()
        ids = self.a.get_vocab(with_added_tokens=True)
        self.bytes_a = [b""] * (max(ids.values()) + 1)
        for token, i in self.a.get_vocab(with_added_tokens=False).items():
            if alphabet.keys() >= set(token):
                self.bytes_a[i] = bytes(map(alphabet.__getitem__, token))
        self.bytes_b = []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            self.bytes_b.append(bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("\u2581", " ").encode())
        self.can_cut = not any(re.search(rb"[^ ] ", piece) for piece in self.bytes_b)
        self.sizes_a, self.sizes_b = (np.array(list(map(len, spelled))) for spelled in (self.bytes_a, self.bytes_b))
        # An id as it is written inside a group, at the end of the first side, and at the end of the second.
        self.names = np.array([f"{i}{mark}" for mark in ",|;" for i in range(max(len(self.bytes_a), len(self.bytes_b)))], object)
        self.forget()

    def forget(self):
        self.number: dict[str, int] = {}
        self.n_a, self.n_b, self.n_groups, self.link_ends, self.links = (array("q") for _ in range(5))
        self.rendered: list[str] = []
        self.size = 0

    @property
    def full(self) -> bool:
        return self.size > KNOWN

    def learn(self, pieces: list[str]):
        """Align new pieces as one text; only the last may end with white space.

        A piece that its tokens do not spell out gets the number -1.
        """
        text = " ".join(pieces)
        ids_a = self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids
        ids_b = self.b.encode(text, num_threads=1)
        if not b"".join([self.bytes_a[i] for i in ids_a]) == b"".join([self.bytes_b[i] for i in ids_b]) == b" " + text.encode():
            if len(pieces) == 1:
                self.number[pieces[0]] = -1
            else:
                self.learn(pieces[: len(pieces) // 2])
                self.learn(pieces[len(pieces) // 2 :])
            return
        ids_a, ids_b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
        ends_a = np.cumsum(self.sizes_a[ids_a])
        to_a, to_b = map(np.array, common_ends(ends_a.tolist(), np.cumsum(self.sizes_b[ids_b]).tolist()))
        # Both sides of each group, one after the other: the marks behind the ids tell where they end.
        names = np.empty(len(ids_a) + len(ids_b), np.int64)
        n, n_a, n_b = len(self.names) // 3, np.diff(to_a, prepend=0), np.diff(to_b, prepend=0)
        marked_a, marked_b = ids_a.copy(), ids_b.copy()
        marked_a[to_a - 1] += n
        marked_b[to_b - 1] += 2 * n
        names[np.arange(len(ids_a)) + np.repeat(to_b - n_b, n_a)] = marked_a
        names[np.arange(len(ids_b)) + np.repeat(to_a, n_b)] = marked_b
        names = self.names[names].tolist()
        # Each piece ends with a group.
        last = np.searchsorted(ends_a[to_a - 1], np.cumsum([len(piece.encode()) + 1 for piece in pieces]))
        ends = (to_a + to_b)[last].tolist()
        first = len(self.rendered)
        self.rendered += ["".join(names[a:b]) for a, b in zip([0, *ends], ends)]
        self.number.update(zip(pieces, range(first, first + len(pieces))))
        self.link_ends.frombytes((last + 1 + len(self.links)).tobytes())
        self.links.frombytes((ids_a[to_a - 1] << 32 | ids_b[to_b - 1]).tobytes())
        for known, values in ((self.n_a, to_a[last]), (self.n_b, to_b[last]), (self.n_groups, last + 1)):
            known.frombytes(np.diff(values, prepend=0).tobytes())
        self.size += len(text) + PIECE_COST * len(pieces)

    def find(self, pieces: list[str]) -> np.ndarray:
        """The number of each piece."""
        new = list(dict.fromkeys(piece for piece in pieces if piece not in self.number))
        inner = [piece for piece in new if piece and not piece[-1].isspace()]
        for at in range(0, len(inner), NEW_PIECES):
            self.learn(inner[at : at + NEW_PIECES])
        for piece in new:
            if not piece or piece[-1].isspace():
                self.learn([piece])
        return np.array([self.number[piece] for piece in pieces], np.int64)

    def numbers(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts' pieces in a row, and where each text's end.

        A text that is empty, or that the tokens do not spell out, has none.
        """
        odd = pc.match_substring_regex(texts, SPACED_OUT).to_numpy(zero_copy_only=False) | (not self.can_cut)
        empty = pc.equal(texts, "").to_numpy(zero_copy_only=False)
        parts = pc.split_pattern(pc.if_else(pa.array(odd), "", texts), " ")
        words = parts.values.dictionary_encode()
        plain = ~(odd | empty)
        offsets = parts.offsets.to_numpy().astype(np.int64)
        sizes = np.diff(offsets) * plain
        index = words.indices.to_numpy()[np.repeat(plain, np.diff(offsets))]
        used = np.unique(index)
        place = np.zeros(len(words.dictionary), np.int64)
        place[used] = self.find(words.dictionary.take(pa.array(used)).to_pylist())
        numbers = place[index]
        if odd.any():
            rows = np.split(numbers, np.cumsum(sizes)[:-1])
            for i in np.flatnonzero(odd & ~empty).tolist():
                text = " " + texts[i].as_py()
                rows[i] = self.find([piece[1:] for piece in (CUT.split(text) if self.can_cut else [text])])
            numbers, sizes = np.concatenate(rows), np.array(list(map(len, rows)))
        ends = np.cumsum(sizes)
        if -1 in numbers:
            text = np.repeat(np.arange(len(sizes)), sizes)
            keep = ~np.isin(text, text[numbers < 0])
            numbers, ends = numbers[keep], np.r_[0, np.cumsum(keep)][ends]
        return numbers, ends


def aligner(byte_level: str, pieces: str) -> Aligner:
    """This worker's aligner for two tokenizer files."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return worker_local(f"aligner_{byte_level}_{pieces}", lambda: Aligner(byte_level, pieces))


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, keep: list[str] | None = None) -> DataFrame:
    """Align the tokens of two tokenizers in the whole of every text.

    ``byte_level`` is a file of the tokenizers library with a byte-level
    vocabulary, ``pieces`` one of the sentencepiece library; each executor must
    be able to read both.  The first one gets a space before the text, as the
    second adds one itself.

    Returns the struct ``kept`` (columns ``keep``), ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``groups``, such as 5,6|7;8|9 (ids joined by commas, the two
    sides by a bar, groups by semicolons), and ``links``, the two ids that end
    each group, the first in the upper half of a number.  Texts that are null or
    empty, or that the tokens do not spell out byte by byte, have no tokens.
    """
    def make():
        known = aligner(byte_level, pieces)

        def run(texts):
            if known.full:
                known.forget()
            numbers, ends = known.numbers(pc.fill_null(texts, ""))
            stops = np.array(known.link_ends)[numbers]
            n_links = np.array(known.n_groups)[numbers]
            own = np.repeat(stops - np.cumsum(n_links), n_links) + np.arange(n_links.sum())
            sizes = [sums(np.array(x)[numbers], ends) for x in (known.n_a, known.n_b, known.n_groups)]
            rendered = [known.rendered[i] for i in numbers.tolist()]
            groups = ["".join(rendered[a:b])[:-1] for a, b in zip([0, *ends.tolist()], ends.tolist())]
            links = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes[2])], pa.int32()), pa.array(np.array(known.links)[own]))
            return [*map(pa.array, sizes), pa.array(groups, pa.string()), links]
        return run

    fields = [*(T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups")), T.StructField("groups", T.StringType()),
              T.StructField("links", T.ArrayType(T.LongType()))]
    return map_texts(docs, make, fields, keep or ["doc_id"], at_once=TEXTS)


def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of the values up to each of ``ends``, from the one before."""
    return np.diff(np.r_[0, np.r_[0, np.cumsum(values, dtype=np.int64)][ends]])


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often two ids end together in all texts: ``link``, ``n``, and ``best`` unless another first id does so more often with the second.

    Of two linked tokens one is the end of the other, so there are never more
    rows than the tokens of both vocabularies have endings, whatever the corpus.
    """
    found = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    second = F.col("link").bitwiseAND(F.lit(0xFFFFFFFF))
    return found.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(second)))


def with_link_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace ``links`` by ``n_links``, ``n_best`` (those that are ``best``) and ``count_sum`` (the sum of their ``n``)."""
    table = counts.select("link", "n", "best").orderBy("link").toArrow()  # bounded by the vocabularies
    shared = aligned.sparkSession.sparkContext.broadcast([table.column(i).to_numpy() for i in range(3)])
    others = [c for c in aligned.columns if c != "links"]
    rows = aligned.select(F.struct(*map(named, others)).alias(KEPT), "links")

    def look_up(batches):
        links, n, best = shared.value
        for batch in slices(batches, TEXTS):
            own = batch.column(1)
            place = np.searchsorted(links, own.flatten().to_numpy())
            n_links = own.value_lengths().to_numpy().astype(np.int64)
            ends = np.cumsum(n_links)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (n_links, sums(best[place], ends), sums(n[place], ends)))],
                                             names=[KEPT, "n_links", "n_best", "count_sum"])

    schema = T.StructType([rows.schema[KEPT], *(T.StructField(name, T.LongType()) for name in ("n_links", "n_best", "count_sum"))])
    return rows.mapInArrow(look_up, schema).select(f"{KEPT}.*", "n_links", "n_best", "count_sum")


def document_alignment(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Align the tokens of two public tokenizers in all documents; ``tokenizers`` is their folder, by default TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    found = align_tokens(read_table(spark, tables_dir, "documents", ["doc_id", "text"]),
                         os.path.join(folder, BYTE_LEVEL_FILE), os.path.join(folder, PIECE_FILE))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    found = materialize(found.select(f"{KEPT}.doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"), "alignment", "links")
    return with_link_counts(found, link_counts(found)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
