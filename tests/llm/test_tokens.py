import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from edgewise.llm import packing, token_files
from edgewise.llm.tokens import TextEncoder, tokenizer_file
from rows import documents, prose

SIGNS = ["'", "s", "t", "re", "ll", " ", "  ", "\n", "\t", "don", "é", "3", "½", "!", " ", "　", "日本",
         "<|endoftext|>", "\r\n", "\x1c", "\x85", "\0", "😀"]


@pytest.fixture(scope="module")
def tokenizer():
    plain = Tokenizer.from_file(tokenizer_file())
    plain.encode_special_tokens = True
    return plain


def test_encoder_gives_the_library_ids(tokenizer):
    rng = random.Random(3)
    texts = [None, "", prose(1, 3000)] + ["".join(rng.choices(SIGNS, k=rng.randint(0, 12))) for _ in range(4000)]
    ids, at = TextEncoder(tokenizer_file()).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[at[i] : at[i + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


TEXTS = [None, "", "a", prose(1, 40), prose(1, 40), prose(2, 3000), " \n ", prose(3, 700)] + [prose(i, 90) for i in range(40)]


def expected(tokenizer, end):
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for i, t in enumerate(TEXTS)}


def test_packing_places_every_id_once(spark, tokenizer):
    got = packing.pack_documents(documents(spark, TEXTS), tokenizer_file(), group_bytes=4000).collect()
    whole = expected(tokenizer, 1)
    parts, sequences = {}, {}
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.doc_tokens == len(whole[r.doc_id])
        parts.setdefault(r.doc_id, []).append((r.start, ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {d: sum((ids for _, ids in sorted(p)), []) for d, p in parts.items()} == whole
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS


def test_packing_empty_table(spark):
    assert packing.pack_documents(documents(spark, []), tokenizer_file()).count() == 0


def test_first_fit_matches_a_plain_scan():
    rng = np.random.default_rng(5)
    for n in (1, 2, 7, 400):
        sizes = np.sort(rng.integers(1, 101, n))[::-1]
        free, want = [], []
        for s in sizes:
            at = next((i for i, f in enumerate(free) if f >= s), len(free))
            free += [100] if at == len(free) else []
            want.append((at, 100 - free[at]))
            free[at] -= s
        assert list(zip(*packing.first_fit(sizes, 100))) == want


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 5000])
@pytest.mark.parametrize("most", [1, 2, 50_000, 1 << 32])
def test_blocks_round_trip(n, most):
    rng = np.random.default_rng(n)
    ids = rng.integers(0, most, n, dtype=np.uint64).astype(np.uint32)
    ids[::97] = most - 1
    small = np.where(rng.random(n) < 0.97, ids % 9, ids).astype(np.uint32)
    for values in (ids, small):
        assert np.array_equal(token_files.unpack_blocks(token_files.pack_blocks(values)), values)


def test_token_files_return_what_was_written(spark, tokenizer, scratch):
    path = f"{scratch}/tokens"
    token_files.write_token_files(documents(spark, TEXTS), path, tokenizer_file())
    got = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    start = 0
    for r, (doc, ids) in zip(got, expected(tokenizer, 2).items(), strict=True):
        data = np.array(ids, "<u4").tobytes()
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32, r.ids) == (doc, start, len(ids), zlib.crc32(data), data)
        start += len(ids)


def test_token_files_of_an_empty_table(spark, scratch):
    token_files.write_token_files(documents(spark, []), f"{scratch}/none", tokenizer_file())
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
