import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from edgewise.llm import collocations as C


def brute_force(rows, least, top, longest=5):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    counts[lang or "und", tuple(words[i : i + k])] += 1
    found = {}
    for (lang, phrase), a in counts.items():
        if a < least or len(phrase) < 2:
            continue
        cuts = []
        for k in range(1, len(phrase)):
            left, right = counts[lang, phrase[:k]], counts[lang, phrase[k:]]
            cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
        found[lang, phrase] = (a, min(cuts))
    out = []
    for lang in totals:
        kept = []
        for (own, phrase), (a, (score, _, left, right)) in found.items():
            longer = (
                q for (other, q), (n, _) in found.items()
                if other == lang and n >= a and len(q) > len(phrase)
                and any(q[i : i + len(phrase)] == phrase for i in range(len(q) - len(phrase) + 1))
            )
            if own == lang and next(longer, None) is None:
                kept.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def rows():
    """Made-up texts of few words, so that phrases repeat, with odd gaps and signs."""
    rng = random.Random(3)
    vocabulary = ["New", "york", "a", "the", "é", "œuvre", "Ärger", "x y", "of", "'s", "日本"]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", " ; ", "\r\n"]
    out = []
    for i in range(300):
        text = "".join(rng.choice(vocabulary) + rng.choice(gaps) for _ in range(rng.randint(0, 30)))
        out.append((rng.choice(["en", "de", None, "und"]), text + (" the New York times" if i % 4 == 0 else "")))
    return out + [("en", None), ("en", ""), ("fr", " . "), (None, None), ("en", "the new york times " * 3000)]


def test_collocations_match_brute_force(spark):
    data = rows()
    docs = spark.createDataFrame([(*r, 1, 2, "k") for r in data], "lang string, text string, n int, size int, phrase string")
    for least, top in ((8, 2000), (20, 5)):
        got = sorted(tuple(r) for r in C.collocations(docs.repartition(3), least, top=top).collect())
        assert got == brute_force(data, least, top) and got


def test_colliding_fingerprints_change_no_count(monkeypatch):
    monkeypatch.setattr(C._Texts, "fingerprints", lambda self, size: self._hashes.windows(size) & np.uint64(0))
    batch = pa.RecordBatch.from_pydict({"text": ["a b c a b d a b c", "a b c"], "lang": ["en", "de"]})
    everything = SimpleNamespace(value=np.full(1 << 21, ~np.uint64(0)))
    got = Counter()
    for out in C._spell(2, everything)(iter([batch])):
        for row in out.to_pylist():
            got[row["lang"], row["phrase"]] += row["n"]
    pairs = {("en", "a b"): 3, ("en", "b c"): 2, ("en", "c a"): 1, ("en", "b d"): 1, ("en", "d a"): 1}
    singles = {("en", ""): 9, ("en", "a"): 3, ("en", "b"): 3, ("en", "c"): 2, ("en", "d"): 1}
    german = {("de", ""): 3, ("de", "a"): 1, ("de", "b"): 1, ("de", "c"): 1, ("de", "a b"): 1, ("de", "b c"): 1}
    assert got == pairs | singles | german


def test_scores_beyond_64_bits(spark, monkeypatch):
    huge = 4 * 10**12
    counts = [("en", "", 0, huge * 5), ("en", "a", 1, huge), ("en", "b", 1, huge - 1), ("en", "a b", 2, huge - 7)]
    table = spark.createDataFrame(counts, "lang string, phrase string, size int, n long")
    monkeypatch.setattr(C, "frequent_phrases", lambda *a: table)
    assert C.collocations(table).first().score == 1000 * (huge - 7) * (huge * 5) // (huge * (huge - 1))


def test_no_documents(spark):
    assert C.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
