"""Phrase collocations: word sequences that occur far more often than their parts would by chance.

Every sequence of words gets a Rabin-Karp fingerprint, read off the prefix sums
of one polynomial over the hashes of a text's words. Fingerprints are counted
first, the shorter sequences before the longer ones: a phrase cannot be frequent
unless all words and word pairs in it are, so most sequences never enter a
shuffle. Only sequences with a frequent fingerprint are then written out as
text. Tasks keep a pointer to an occurrence of each and compare the words of all
others with it, and the final counts are grouped by the text itself, so
fingerprints that collide cost time but change no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgewise.llm import tables
from edgewise.llm.bitmaps import bitmap_of, may_hold
from edgewise.llm.text import Hashes, mix, pieces, utf8, words

LONGEST = 5
LEAST = 100
TOP = 2000
UNKNOWN = "und"
PIECE_BYTES = 1 << 21
FLUSH_KEYS = 1 << 21

# Full stop, comma, semicolon, colon, exclamation and question mark, and line breaks: no phrase crosses them.
_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_GAP = _BREAK.copy()
_GAP[[9, 32]] = True


class _Texts:
    """The words of a few texts as numbers, with fingerprints of all their sequences.

    Equal words have equal numbers, so sequences are compared exactly.
    """

    def __init__(self, part: pa.RecordBatch):
        data, offsets = utf8(part.column("text"))
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        start, end, row = words(data, offsets, _GAP)
        letters = pa.py_buffer(data[~_GAP[data]])
        ends = pa.py_buffer(np.concatenate([np.zeros(1, np.int64), np.cumsum(end - start)]))
        coded = pa.Array.from_buffers(pa.large_string(), len(start), [None, ends, letters]).dictionary_encode()
        self.dictionary, self.word = coded.dictionary, coded.indices.to_numpy()
        tongues = pc.fill_null(part.column("lang"), UNKNOWN).dictionary_encode()
        self.tongues, self.tongue = tongues.dictionary, tongues.indices.to_numpy()[row]
        # Grows by one or more wherever a phrase must end.
        self._clause = np.cumsum(_BREAK[data])[start] + row
        self._hashes = Hashes(self._each(self.dictionary)[self.word])
        self._seed = self._each(self.tongues)[self.tongue]

    @staticmethod
    def _each(dictionary: pa.Array) -> np.ndarray:
        data, offsets = utf8(dictionary)
        return Hashes(data).of(offsets[:-1], offsets[1:])

    def fingerprints(self, size: int) -> np.ndarray:
        """The fingerprint of the ``size`` words from each word on, in its language."""
        prints = self._hashes.windows(size)
        return mix(prints + self._seed[: len(prints)])

    def within(self, size: int) -> np.ndarray:
        """Whether the ``size`` words from each word on belong to one clause."""
        n = max(0, len(self.word) - size + 1)
        return self._clause[:n] == self._clause[size - 1 :]


def _count(sizes: range, known: int, bitmap):
    """Counts fingerprints of the given sizes whose parts of ``known`` words may all be frequent."""

    def flush(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        for at in range(0, len(keys), 100_000):
            some = slice(at, at + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(keys[some].view(np.int64)), pa.array(n[some])], ["key", "n"])

    def run(batches):
        held, count = [], 0
        for batch in batches:
            for part in pieces(batch, "text", PIECE_BYTES):
                texts = _Texts(part)
                frequent = may_hold(bitmap.value, texts.fingerprints(known)) if known else None
                for size in sizes:
                    use = texts.within(size)
                    for at in range(size - known + 1 if known else 0):
                        use &= frequent[at : at + len(use)]
                    held.append(texts.fingerprints(size)[use])
                    count += len(held[-1])
                if count >= FLUSH_KEYS:
                    yield from flush(held)
                    held, count = [], 0
        if count:
            yield from flush(held)

    return run


def _spell(longest: int, bitmap):
    """Writes out the sequences whose fingerprint may be frequent, once for each piece of text."""

    def run(batches):
        for batch in batches:
            for part in pieces(batch, "text", PIECE_BYTES):
                texts = _Texts(part)
                langs, n = np.unique(texts.tongue, return_counts=True)
                columns = [(texts.tongues.take(pa.array(langs)), pa.array([""] * len(langs), pa.large_string()), 0, n)]
                for size in range(1, longest + 1):
                    prints = texts.fingerprints(size)
                    at = np.flatnonzero(texts.within(size) & may_hold(bitmap.value, prints))
                    at = at[np.argsort(prints[at], kind="stable")]
                    # A new group begins where the language or any word differs from the occurrence before.
                    same = [texts.tongue[at], *[texts.word[at + k] for k in range(size)]]
                    new = np.any([c[1:] != c[:-1] for c in same], axis=0)
                    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(at)), bool), new]))
                    spelt = [texts.dictionary.take(pa.array(texts.word[at[first] + k])) for k in range(size)]
                    phrase = pc.binary_join_element_wise(*spelt, pa.scalar(" ", pa.large_string()))
                    lang = texts.tongues.take(pa.array(texts.tongue[at[first]]))
                    columns.append((lang, phrase, size, np.diff(np.append(first, len(at)))))
                for lang, phrase, size, n in columns:
                    yield pa.RecordBatch.from_arrays(
                        [lang.cast(pa.string()), phrase.cast(pa.string()), pa.array(np.full(len(n), size, np.int32)),
                         pa.array(n.astype(np.int64))],
                        ["lang", "phrase", "size", "n"],
                    )

    return run


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """Every sequence of 1 to ``longest`` words that occurs ``least`` times or more in a language.

    ``docs`` has ``text`` and ``lang``; other columns stay out of it. Returns
    ``lang, phrase, size, n`` with words joined by one space. The phrase of
    size 0 stands for the language itself: its ``n`` counts all words. Letters
    A to Z count as lower case. A NULL text is empty, a NULL language is
    ``und``. Texts are read whole, however long.
    """
    spark = docs.sparkSession
    slim = docs.select(F.col("text").cast("string"), F.col("lang").cast("string"))
    shared, found = None, []
    for sizes, known in ((range(1, 2), 0), (range(2, 3), 1), (range(3, longest + 1), 2)):
        counted = slim.mapInArrow(_count(sizes, known, shared), "key long, n long")
        counted = counted.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        found.append(bitmap_of(tables.store(counted, "fingerprints"), "key"))
        shared = spark.sparkContext.broadcast(found[-1])
    shared = spark.sparkContext.broadcast(np.bitwise_or.reduce(found))
    spelt = slim.mapInArrow(_spell(longest, shared), "lang string, phrase string, size int, n long")
    counts = spelt.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    return tables.store(counts.where((F.col("n") >= least) | (F.col("size") == 0)), "phrases")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language that are most surprising given the counts of their parts.

    A phrase cut in two has the score ``floor(1000 * a * n / (l * r))``: ``a``
    counts the phrase, ``l`` and ``r`` its parts and ``n`` all words of the
    language. Its lowest score counts, at the earliest such cut. A phrase that
    only ever occurs inside a longer one is left out. Returns ``lang, rank,
    phrase, a, l, r, n, score``, ranked by score, then count, then the phrase's bytes.
    """
    phrases = frequent_phrases(docs, least, longest)
    long_enough = phrases.where("size >= 2")
    cuts = (
        long_enough.select("lang", "phrase", F.col("n").alias("a"), "size", F.split("phrase", " ").alias("words"))
        .withColumn("cut", F.explode(F.expr("sequence(1, size - 1)")))
        .withColumn("left", F.expr("array_join(slice(words, 1, cut), ' ')"))
        .withColumn("right", F.expr("array_join(slice(words, cut + 1, size - cut), ' ')"))
        .drop("words", "size")
    )
    left = phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    # One row for each language.
    totals = F.broadcast(phrases.where("size = 0").select("lang", "n"))
    # Products of three counts may pass 64 bits.
    score = F.expr(
        "cast(1000 * a as decimal(19, 0)) * cast(n as decimal(19, 0))"
        " div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"
    )
    scored = (
        cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))
    )
    # A longer phrase with the same count also lends it to every phrase in between, so one word more is enough.
    inside = phrases.where("size >= 3").select(
        "lang", F.col("n").alias("a"),
        F.explode(F.expr("array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))")).alias("phrase"),
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(inside, ["lang", "phrase", "a"], "left_anti")
        .select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
        .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The collocations of every language in all documents."""
    return collocations(tables.read(spark, root, "documents"))
