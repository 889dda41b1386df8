import re

import xxhash

from edgewise.llm import simhash
from rows import documents, prose


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2 and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def near_copies(seed, count):
    words = prose(seed, 400).split()
    return [" ".join(words[:i] + ["changed"] + words[i + 1 :]) for i in range(0, 400, 400 // count)]


def test_components_match_all_pairs(spark):
    texts = [None, "", " \n", "One", "one", "one two", "É a b", "é a b", prose(1, 9000)]
    texts += near_copies(2, 60) + near_copies(3, 20) + [prose(i, 30) for i in range(40)] + [prose(7, 30)] * 5
    prints = [plain_fingerprint(t) for t in texts]
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == plain_components(prints)


def test_split_tiles_lose_no_link(spark):
    prints = [(1 << i) | (1 << j) for i in range(16) for j in range(i)] + [0xFFFF << 20, 0xFFFF << 21]
    df = spark.createDataFrame([(p,) for p in prints], "print long")
    from edgewise.operators.components import connected_components

    got = connected_components(simhash.close_fingerprints(df, 2, part_rows=7)).collect()
    assert {r.id for r in got} == set(prints) and len({r.label for r in got}) == 2


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
