import re
from itertools import combinations

from edgewise.llm import decontamination
from rows import documents, prose


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def plain_leaks(texts, items):
    """Compares every window of every item with every place of every text."""
    found = set()
    for d, text in enumerate(texts):
        have = words(text)
        for i, item in items:
            want = words(item)
            size = min(16, len(want))
            for a in range(len(want) - size + 1):
                for p in range(1 - size, len(have)):
                    same = sum(0 <= p + k < len(have) and have[p + k] == want[a + k] for k in range(size))
                    if size and same >= (0.8 * size if size >= 8 else size):
                        found.add((d, i))
    return found


def replaced(text, places):
    out = text.split()
    for p in places:
        out[p] = "other"
    return " ".join(out)


def test_same_leaks_as_comparing_everything(spark):
    items = [(i, prose(i, n)) for i, n in enumerate((40, 20, 15, 8, 7, 30))] + [(6, None), (7, ""), (5, prose(5, 30))]
    items += [(8, "the same word " * 9)]
    around = [prose(100 + i, 12) for i in range(20)]
    texts = [None, "", "one", items[0][1], items[3][1].upper(), items[4][1], around[0]]
    texts += [f"{a}, {replaced(items[i][1], p)}! {b}" for a, b, i, p in (
        (around[1], around[2], 0, [4, 8, 12, 20, 24, 28, 33, 37]), (around[3], around[4], 1, [3, 7, 11]),
        (around[5], around[6], 1, range(0, 20, 2)), (around[7], around[8], 2, [4, 8, 12]),
        (around[9], "", 2, [3, 6, 9, 12]), ("", around[10], 5, range(0, 13)), ("", around[11], 5, range(0, 20)))]
    texts += [" ".join(items[0][1].split()[10:24]), "the same word " * 400, texts[3]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contaminated_documents(documents(spark, texts), benchmark).collect()
    assert len(got) == len({(r.doc_id, r.item_id) for r in got})
    assert {(r.doc_id, r.item_id) for r in got} == plain_leaks(texts, items)


def test_without_broadcast_and_without_rows(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", -1)
    item = spark.createDataFrame([(1, prose(1, 20))], "item_id long, text string")
    docs = documents(spark, [prose(1, 20), prose(2, 20)])
    assert [(r.doc_id, r.item_id) for r in decontamination.contaminated_documents(docs, item).collect()] == [(0, 1)]
    assert decontamination.contaminated_documents(documents(spark, []), item).count() == 0
    assert decontamination.contaminated_documents(docs, item.limit(0)).count() == 0


def test_short_items_with_any_allowed_words_replaced(spark):
    items = [(n, prose(n, n)) for n in (8, 9, 10, 12, 15, 16, 3)]
    want = {(n, p): replaced(text, p) for n, text in items for p in combinations(range(n), n // 5 if n >= 8 else 0)}
    texts = [f"{prose(50, 3)} {text} {prose(51, 3)}" for text in want.values()]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated_documents(documents(spark, texts), benchmark).collect()}
    assert got == {(i, n) for i, (n, _) in enumerate(want)}


def test_scripts_without_spaces(spark):
    item = "床前明月光，疑是地上霜。举头望明月，低头思故乡。"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = documents(spark, ["他说：" + item[:18] + "很好", "今天天气很好，我们去公园散步，然后回家吃饭。"])
    assert [r.doc_id for r in decontamination.contaminated_documents(docs, benchmark).collect()] == [0]
