import zlib
from collections import Counter

from edgewise.llm import sharding
from rows import documents, prose

TEXTS = [None, "", "é"] + [prose(i % 50, 5) for i in range(3000)]


def shards(spark, weights, grown=None):
    return sharding.shard_documents(documents(spark, TEXTS), weights, grown).collect()


def test_slots_sizes_and_growth(spark):
    rows = shards(spark, [1.0] * 8, [1.0] * 9)
    assert len(rows) == len(TEXTS)
    for r in rows:
        data = (TEXTS[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        assert r.grown_shard in (r.shard, 8)
    for shard, n in Counter(r.shard for r in rows).items():
        assert 300 < n < 450
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    assert 250 < sum(r.grown_shard == 8 for r in rows) < 420


def test_weights_set_the_shares(spark):
    share = Counter(r.shard for r in shards(spark, [3.0, 1.0, 0.0]))
    assert share[2] == 0 and 2.5 < share[0] / share[1] < 3.6


def test_repeated_and_missing_keys(spark):
    rows = [(None, "a"), (None, "a"), (5, "b"), (5, "b"), (5, None)]
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), [1.0, 1.0]).collect()
    assert len(got) == 5 and len({(r.shard, r.slot) for r in got}) == 5
    assert len({r.shard for r in got if r.doc_id == 5}) == 1
    assert sharding.shard_documents(documents(spark, []), [1.0]).count() == 0
