import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgewise.llm import language, quality, toxicity
from rows import documents, prose

# Made-up insults stand for toxic text; the endings vary.
INSULTS = ("grubling", "grublings", "snotface", "snotfaced")


def toxic_rows(spark):
    texts = [prose(i, 80) + (f" {INSULTS[i % 4]} {INSULTS[i % 3]}" if i % 3 == 0 else "") for i in range(300)]
    texts += [None, "", " \n", "GRUBLING!", prose(1, 20000)]
    labels = [(i, 1, int(i % 3 == 0)) for i in range(300)] + [(None, 1, 1), (301, None, None)]
    return documents(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_toxicity_of_held_out_rows(spark):
    got = {r.doc_id: r for r in toxicity.score_toxicity(*toxic_rows(spark)).collect()}
    assert len(got) == 305 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    held = [i for i in range(300) if got[i].held_out]
    assert np.mean([got[i].predicted == (i % 3 == 0) for i in held]) > 0.95
    assert [got[i].predicted for i in (300, 301, 302, 303, 304)] == [0, 0, 0, 1, 0]


def test_toxicity_inside_words_and_without_spaces(spark):
    """Made-up insults in the middle of compounds and of clauses without spaces."""
    signs = "".join(chr(0x4E00 + 7 * i) for i in range(900))
    texts = []
    for i in range(400):
        if i % 2:
            clause = prose(i, 12, signs).replace(" ", "")
            texts.append(clause[:20] + "龘龖" * (i % 4 == 1) + clause[20:])
        else:
            texts.append(prose(i, 30) + f" {prose(i, 1)}xx{'grubling' * (i % 4 == 0)}{prose(i + 1, 1)}")
    labels = spark.createDataFrame([(i, int(i % 4 < 2)) for i in range(400)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(documents(spark, texts), labels).where("held_out").collect()
    assert np.mean([r.predicted == (r.doc_id % 4 < 2) for r in got]) > 0.9


def test_toxicity_without_labels_or_rows(spark):
    docs, labels = toxic_rows(spark)
    assert not toxicity.score_toxicity(docs, labels.limit(0)).where("predicted = 1").count()
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0


def plain_perplexity(trusted, texts, order=5):
    """Interpolated modified Kneser-Ney over bytes, computed n-gram by n-gram from counts in memory."""
    def grams(text, size):
        data = b" " * (order - 1) + bytes(48 if 48 <= b < 58 else 32 if 9 <= b < 14 else b for b in text.encode())
        return [data[i - size + 1 : i + 1] for i in range(order - 1, len(data))]

    counts = {order: Counter(g for t in trusted for g in grams(t, order))}
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(g[1:] for g in counts[size + 1])
    cut, contexts = {}, {}
    for size, own in counts.items():
        n = [max(1, sum(c == k for c in own.values())) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        cut[size] = [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]
        for g, c in own.items():
            contexts.setdefault((size, g[:-1]), []).append(c)

    def chance(g):
        if not g:
            return 1 / 256
        around = contexts.get((len(g), g[:-1]))
        if not around:
            return chance(g[1:])
        discount = [cut[len(g)][min(c, 3) - 1] for c in around]
        n = counts[len(g)][g]
        seen = n - cut[len(g)][min(n, 3) - 1] if n else 0
        return (seen + sum(discount) * chance(g[1:])) / sum(around)

    return [np.exp(np.mean([-np.log(chance(g)) for g in grams(t, order)])) for t in texts]


def test_perplexity_matches_plain_kneser_ney(spark):
    trusted = [prose(i, 40, "abcé") + " 12, 7\t" for i in range(12)]
    texts = trusted[:2] + [prose(90, 30, "abcdé"), "日本 aé", "zzz", "a", trusted[0], prose(91, 3000, "abc")]
    docs = documents(spark, texts + [None, ""])
    model = quality.learn_model(documents(spark, trusted))
    want = plain_perplexity(trusted, texts)
    for shard_rows in (1 << 22, 300):
        sums = quality.text_perplexity(docs, model, shard_rows)
        got = {r.doc_id: r.perplexity for r in docs.select("doc_id", F.xxhash64("text").alias("text_id")).join(sums, "text_id").collect()}
        assert got == pytest.approx(dict(enumerate(want)), rel=1e-4)


def test_quality_keeps_prose_and_rejects_noise(spark):
    """Junk in letters of its own is found in any script, also in one that trusted text uses."""
    good = [prose(i, 200, "aeioulmnrst" if i % 2 else "абвгдежз") for i in range(200)]
    noise = [prose(i, 200, ("#$%&*()AEIOU@", "рстуфхцч", "αβγδε")[i % 3]) for i in range(21)]
    docs = documents(spark, good + noise + [None, ""])
    trusted = spark.range(100).withColumnRenamed("id", "doc_id")
    got = {r.doc_id: r.keep for r in quality.judge_quality(docs, trusted).collect()}
    assert np.mean([got[i] for i in range(200)]) > 0.9
    assert not any(got[i] for i in range(200, 223))
    assert quality.judge_quality(docs.limit(0), trusted).count() == 0
    assert quality.judge_quality(docs, trusted.limit(0)).where("keep").count() == 221


def test_languages_of_held_out_rows(spark):
    letters = {"en": "aehinorst", "de": "aehinorstz", "fr": "aeiouélç", "es": "aeiouñló", "tlh": "qhjvx"}
    rows = [(i, prose(i, 60, letters[name]), name) for i, name in enumerate(list(letters) * 60)]
    rows += [(900, None, "en"), (901, "", "en"), (902, "12 34 !?", "fr"), (903, "é", None), (904, prose(5, 60, letters["fr"]), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify_languages(docs, F.col("doc_id") % 3 != 1).collect()}
    held = [(i, name) for i, _, name in rows[:300] if i % 3 == 1]
    assert np.mean([got[i].lang_pred == name for i, name in held]) > 0.9
    assert [got[i].lang_pred for i in (900, 901, 902, 904)] == ["und", "und", "und", "fr"]
    assert got[903].lang_pred in letters and all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in language.identify_languages(docs, F.lit(False)).collect()} == {"und"}


def test_language_sample_counts_equal_rows_once_and_stays_within_its_size(spark):
    rows = [(i, f"the {i} house and the garden", "en") for i in range(30)] + [(1, "la maison et le jardin", "fr")] * 50
    rows += [(None, "une maison", "fr"), (2, None, "fr"), (3, "", "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sizes = {}

    def remember(x, languages):
        sizes.update({name: languages.count(name) for name in languages})
        return len(x)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language, "fit_languages", remember)
        assert language.learn_languages(docs, F.lit(True), per_language=10) == 12
    assert sizes == {"en": 10, "fr": 2}
