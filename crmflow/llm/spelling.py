"""Group the spelling variants of the words of a corpus.

Words are counted over all texts.  Two words are near if one inserted, deleted
or replaced character turns one into the other; a rare word takes the far more
frequent near word as its form.  Near words are found with a trie of letter
counts (:mod:`crmflow.llm.letter_trie`).  Its upper levels are planned from a
small histogram, so that Spark can search the parts below in separate tasks.
"""

from __future__ import annotations

import re
from math import ceil, log

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmflow.llm.letter_trie import LetterTrie
from crmflow.llm.texts import named
from crmflow.session import materialize

MIN_CHARS = 7
MIN_COUNT = 2
#: Texts whose words are held at once.
TEXTS = 1000
#: A word's form occurs at least so many times as often as the word.
FORM_RATIO = 10
#: The trie's upper levels: counts of these letters, each cut off at ``MOST``.  They make at most 4,096 classes of words.
UPPER_LETTERS, MOST = "etaoin", 3
#: Words that one part of the trie holds.  Very large vocabularies make larger parts, at most about ``MAX_PARTS``.
PART_WORDS, MAX_PARTS = 10_000, 10_000

#: A-Z are lower-cased; letters and bytes beyond ASCII stay, all else becomes a space.
LETTER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: UTF-8 of every character beyond ASCII that is not one of U+00C0 to U+00FF.
OTHER_CHARACTERS = re.compile(rb"[\xc2\xc4-\xff][\x80-\xbf]*")


def letter_runs(text: str) -> list[bytes]:
    """Maximal runs of A-Z, a-z and U+00C0 to U+00FF as UTF-8, with A-Z lower-cased."""
    data = text.encode("utf-8", "replace").translate(LETTER_BYTES)
    return (data if text.isascii() else OTHER_CHARACTERS.sub(b" ", data)).split()


def word_counts(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all of ``text``, for words of some length that occur more than rarely."""
    def count(batches):
        for texts in (batch.column(0).slice(at, TEXTS) for batch in batches for at in range(0, len(batch), TEXTS)):
            words = [w for text in texts.to_pylist() if text for w in letter_runs(text) if len(w) >= min_chars]
            found = pa.array(words, pa.binary()).cast(pa.string())
            found = found.filter(pc.greater_equal(pc.utf8_length(found), min_chars)).value_counts()
            yield pa.RecordBatch.from_arrays([found.field(0), found.field(1)], names=["word", "n"])

    counted = docs.select(named("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def upper_class(word: str):
    """Class of a word in the trie's upper levels: its counts of ``UPPER_LETTERS`` as digits, the first letter's first."""
    digits = [F.least(F.length(word) - F.length(F.translate(word, c, "")), F.lit(MOST)) for c in UPPER_LETTERS]
    return sum(d * (MOST + 1) ** (len(digits) - 1 - i) for i, d in enumerate(digits)).cast("int")


def near_classes(number: int) -> list[int]:
    """Classes that one surplus and one deficit can reach, ``number`` itself included."""
    base, n = MOST + 1, len(UPPER_LETTERS)
    digits = [number // base**i % base for i in range(n)]
    up = [i for i in range(n) if digits[i] < MOST]
    down = [i for i in range(n) if digits[i] > 0]
    return [number, *(number + base**i for i in up), *(number - base**i for i in down),
            *(number + base**i - base**j for i in up for j in down if i != j)]


def plan_parts(sizes: dict[int, int]) -> list[tuple[int, int, int, list[int]]]:
    """Cut the classes, in trie order, into parts of about ``PART_WORDS`` words.

    Returns for each class its first part, the number of parts its words are
    dealt over (more than one for a class too large for a part), and all parts
    that hold words within reach.
    """
    room = max(PART_WORDS, sum(sizes.values()) // MAX_PARTS)
    homes, part, held = {}, 0, 0
    for number in sorted(sizes):
        if held and held + sizes[number] > room:
            part, held = part + 1, 0
        homes[number] = part, max(1, ceil(sizes[number] / room))
        part, held = part + homes[number][1] - 1, held + sizes[number]
    return [(number, *homes[number], sorted({p for near in near_classes(number) if near in homes
                                             for p in range(homes[near][0], sum(homes[near]))})) for number in homes]


def search_parts(batches, min_chars: int):
    """Near words in rows (part, visitor, word, n) that are sorted by part, the part's own words first.

    Own words are kept in a trie and searched against each other; the words that
    visit are searched against it batch by batch.
    """
    own, held, trie, trie_words, counts = None, [], None, None, None

    def near(words: pa.Array, n: pa.Array, found) -> pa.RecordBatch:
        """Both directions of the pairs: word, its near word and how often that occurs."""
        a, b = (pa.array(side) for side in found)
        return pa.RecordBatch.from_arrays([
            pa.concat_arrays([words.take(a), trie_words.take(b)]), pa.concat_arrays([trie_words.take(b), words.take(a)]),
            pa.concat_arrays([counts.take(b), n.take(a)])], names=["word", "near", "n"])

    def grow():
        nonlocal trie, trie_words, counts
        rows = pa.Table.from_batches(held).combine_chunks()
        trie_words, counts = (rows.column(i).combine_chunks() for i in (2, 3))
        trie = LetterTrie(trie_words.to_pylist(), min_chars)
        for found in trie.near_pairs(trie):
            yield near(trie_words, counts, found)

    for batch in batches:
        at = 0
        runs = pc.run_end_encode(pc.add(pc.multiply(batch.column(0), 2), batch.column(1).cast(pa.int32())))
        for key, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            rows, at = batch.slice(at, end - at), end
            if key // 2 != own:
                if held and trie is None:
                    yield from grow()
                own, held, trie = key // 2, [], None
            if key % 2 == 0:
                held.append(rows)
            elif held:
                if trie is None:
                    yield from grow()
                for found in LetterTrie(rows.column(2).to_pylist(), min_chars).near_pairs(trie):
                    yield near(rows.column(2), rows.column(3), found)
    if held and trie is None:
        yield from grow()


def near_words(words: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Every pair of near words of ``words`` (distinct ``word``, and ``n``), in both directions: ``word``, ``near``, its ``n``."""
    spark = words.sparkSession
    classed = words.select("word", "n", upper_class("word").alias("class"))
    sizes = {r["class"]: r["count"] for r in classed.groupBy("class").count().collect()}  # at most 4,096 classes
    plan = plan_parts(sizes)
    parts = spark.createDataFrame(plan, "class int, first int, parts int, reach array<int>")
    home = F.col("first") + F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    # Each pair of parts is searched once: words visit the parts behind their own.
    placed = (classed.join(F.broadcast(parts), "class").withColumn("home", home)
              .select("word", "n", "home", F.explode(F.filter("reach", lambda p: p >= F.col("home"))).alias("part"))
              .select("part", (F.col("part") != F.col("home")).alias("visitor"), "word", "n"))
    n_parts = max((p[1] + p[2] for p in plan), default=1)
    return (placed.repartition(n_parts, "part").sortWithinPartitions("part", "visitor")
            .mapInArrow(lambda batches: search_parts(batches, min_chars), "word string, near string, n long"))


def follow_forms(forms: DataFrame, most: int) -> DataFrame:
    """The last form of each ``word`` that has a ``form``, as ``root``.

    Each form occurs ``FORM_RATIO`` times as often as the word before it and
    none more than ``most`` times, which bounds the length of a chain; every
    step doubles how far a word has come.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    longest = max(1.0, log(max(most, 1), FORM_RATIO))
    for _ in range(ceil(log(longest, 2))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        roots = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root")), "spelling", "roots")
    return roots


def spelling_variants(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """Group the words in column ``text`` of ``docs`` by spelling.

    Returns one row per word of at least ``min_chars`` characters (7 or more)
    and ``min_count`` occurrences: ``word``, ``form`` (its near word of the most
    occurrences, the first in code point order if several tie, or null if that
    is not ``FORM_RATIO`` times as frequent), ``root`` (the end of the chain of
    forms), ``n``, ``n_near`` (near words) and ``form_n``.  Null and empty texts
    have no words; repeated rows count again; other columns are not read.
    """
    words = materialize(word_counts(docs, min_chars, min_count), "spelling", "words")
    best = F.min(F.struct((-F.col("n")).alias("n"), F.col("near").alias("form")))
    near = near_words(words, min_chars).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= FORM_RATIO * F.col("n")
    judged = words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.n")).alias("form_n"))
    judged = materialize(judged, "spelling", "judged")
    most = judged.agg(F.max("n")).first()[0] or 0
    roots = follow_forms(judged.filter("form is not null").select("word", "form"), most)
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
