"""Benchmark decontamination with spaced seeds.

A seed hashes six or five of eight words in a row and ignores the others. The
three masks ignore every position once between them, so a stretch of eight
words with one word replaced still shares a seed with the original. Seeds of
the documents are joined with those of the benchmark, and around every hit the
words are compared one by one: a document is contaminated by an item if, over a
window of sixteen words (or all of a shorter item), four fifths of the words
agree in place. The masks find a stretch in any such window of eight, nine or
sixteen words. Items of ten to fifteen words are also seeded by pieces of three
words, one piece more than words may be replaced, so one of them is always
intact. Items under eight words must agree in every word. So the seeds lose
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm import tables

SPAN = 8
MASKS = ((1, 2, 4, 5, 7), (0, 2, 3, 5, 6), (0, 1, 3, 4, 6, 7))
WINDOW = 16
AGREEMENT = 0.8
PIECE = 3
BROADCAST_BYTES = 4 << 20
# Thai, Lao, Burmese, Khmer, Japanese and Chinese letters.
_UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}])"


def _words(text: str) -> Column:
    """Runs of letters and digits in lower case; in scripts without spaces every letter is a word."""
    apart = F.when(F.octet_length(text) > F.length(text), F.regexp_replace(text, _UNSPACED, " $1 ")).otherwise(F.col(text))
    return F.filter(F.split(F.lower(apart), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _seeds(rows: DataFrame, lengths: list[int], *keep: str) -> DataFrame:
    """``keep``, ``place``, ``length`` and ``seed`` at every place of the column ``words``.

    There is one seed for every mask, with a length of ``SPAN``, and one for all words of each of ``lengths``.
    """
    shifted = [F.slice("words", i + 1, F.greatest(F.size("words"), F.lit(0))).alias(f"w{i}") for i in range(SPAN)]
    runs = rows.select(*keep, F.posexplode(F.arrays_zip(*shifted)).alias("place", "run"))
    kinds = [(SPAN, mask) for mask in MASKS] + [(n, range(n)) for n in lengths]
    seeds = [
        F.when(F.col("run")[f"w{n - 1}"].isNotNull(), F.xxhash64(F.lit(k), *[F.col("run")[f"w{i}"] for i in places]))
        for k, (n, places) in enumerate(kinds)
    ]
    length = F.get(F.array(*[F.lit(n) for n, _ in kinds]), F.col("kind")).alias("length")
    found = runs.select(*keep, "place", F.posexplode(F.array(*seeds)).alias("kind", "seed"))
    return found.where("seed is not null").select(*keep, "place", length, "seed")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document that holds a passage of a benchmark item, with the item.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; other
    columns are ignored. Returns ``doc_id, item_id, agreeing, compared``: how
    many words agree in the best window, and its length. Items with fewer than
    eight words match wherever all their words follow each other. NULL or empty
    texts never match. Repeated rows and items count once.
    """
    items = benchmark.select("item_id", _words("text").alias("item_words")).where(F.size("item_words") > 0)
    size = F.size("item_words")
    in_pieces = (size >= SPAN + 2) & (size < WINDOW)
    # At most one row for each length under eight.
    whole = F.when(in_pieces, PIECE).when(size < SPAN, size)
    lengths = sorted(r[0] for r in items.select(whole.alias("n")).where("n is not null").distinct().collect())
    probes = _seeds(items.withColumn("words", F.col("item_words")), lengths, "item_id", "item_words")
    replaced = F.floor(size * (1 - AGREEMENT) + 1e-9)
    piece = in_pieces & (F.col("length") == PIECE) & (F.col("place") % PIECE == 0) & (F.col("place") <= PIECE * replaced)
    probes = probes.where((F.col("length") == SPAN) | piece | (F.col("length") == size)).select(
        "item_id", F.col("place").alias("item_place"), "seed",
        # Shorter items are compared as a whole.
        F.when(size < WINDOW, 0).otherwise(F.col("place")).alias("covered"),
    )
    if tables.text_bytes(benchmark) <= BROADCAST_BYTES:
        probes, items = F.broadcast(probes), F.broadcast(items)
    texts = docs.select("doc_id", _words("text").alias("words"))
    hits = (
        _seeds(texts, lengths, "doc_id").join(probes, "seed")
        .select("doc_id", "item_id", "covered", (F.col("place") - F.col("item_place")).alias("shift")).distinct()
    )
    hits = hits.groupBy(F.col("doc_id").alias("hit_id")).agg(
        F.collect_set(F.struct("item_id", "covered", "shift")).alias("hits")
    )
    pairs = texts.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id"))).select(
        "doc_id", "words", F.explode("hits").alias("hit")
    )
    pairs = pairs.select("doc_id", "words", "hit.*").join(items, "item_id")
    window = F.least(F.size("item_words"), F.lit(WINDOW))
    # Every window of the item that covers the hit.
    first = F.when(window < WINDOW, 0).otherwise(F.greatest(F.col("covered") + SPAN - window, F.lit(0)))
    last = F.least(F.col("covered"), F.size("item_words") - window)

    def agreeing(start: Column) -> Column:
        def same(k: Column) -> Column:
            there = F.get("words", start + k + F.col("shift"))
            return there.eqNullSafe(F.get("item_words", start + k))

        return F.size(F.filter(F.sequence(F.lit(0), window - 1), same))

    best = F.array_max(F.transform(F.sequence(first, last), agreeing))
    found = pairs.select("doc_id", "item_id", best.alias("agreeing"), window.alias("compared"))
    return (
        found.where(F.col("agreeing") >= F.when(F.col("compared") < SPAN, F.col("compared")).otherwise(AGREEMENT * F.col("compared")))
        .groupBy("doc_id", "item_id").agg(F.max("agreeing").alias("agreeing"), F.max("compared").alias("compared"))
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """All documents that hold a benchmark passage, one row for each document and item."""
    return contaminated_documents(tables.read(spark, root, "documents"), tables.read(spark, root, "benchmark"))
