"""SimHash groups, embedding links and line removal against brute-force versions."""

import random

import numpy as np
import pytest

from qa_analytics.llm import embedding_links as E
from qa_analytics.llm import line_spread as L
from qa_analytics.llm import simhash as S


def components(n, linked):
    parent = list(range(n))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return [root(i) for i in range(n)]


def test_words_within_two_bits_share_a_codeword():
    golay = S.GolayNeighbours()
    words = np.random.default_rng(1).integers(0, 1 << 23, 3000)
    for i in range(23):
        for j in range(i, 23):
            assert (S._first_shared(golay.indices(words), golay.indices(words ^ (1 << i | 1 << j))) >= 0).all()


def test_every_close_pair_meets_under_its_key():
    golay, rng = S.GolayNeighbours(), np.random.default_rng(2)
    a = rng.integers(0, 1 << 63, 500).astype(np.uint64)
    b = a.copy()
    for i in range(len(b)):
        for bit in rng.choice(64, rng.integers(1, 5), replace=False):
            b[i] ^= np.uint64(1) << np.uint64(bit)
    low, high = np.minimum(a, b), np.maximum(a, b)
    key = S.meeting_key(low, high, golay)
    for side in (low, high):
        row, keys = S.bucket_keys(side, golay)
        assert all(key[i] in set(keys[row == i]) for i in range(len(a)))


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefghij") * 3 + str(rng.randrange(50)) for _ in range(80)) for _ in range(6)]
    texts = [t if k == 0 else t.replace(" ", f" w{k} ", 1) for t in base for k in range(8)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [S.fingerprint(t) for t in texts]
    want = components(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    got = {r.doc_id: r for r in S.simhash_groups(docs).collect()}
    assert [got[i].component_id for i in range(len(texts))] == want
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == prints


def test_odd_documents_are_grouped(spark, odd):
    got = [(r.doc_id, r.component_id) for r in S.simhash_groups(odd).collect()]
    assert sorted(got, key=str) == sorted([(1, 1), (1, 1), (2, 2), (3, 2), (None, 2), (4, 4), (5, 1), (6, 6)], key=str)
    assert S.simhash_groups(odd.limit(0)).count() == 0
    with pytest.raises(ValueError):
        S.simhash_groups(odd, max_bits=5)


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=(6, 16))
    x = (centre[rng.integers(0, 6, 120)] + rng.normal(scale=0.24, size=(120, 16))).astype(np.float32)
    x[7] = x[8]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    # Made-up faulty vectors; none of them links.
    rows += [(200, None), (201, []), (202, [0.0] * 16), (203, [float("nan")] * 16), (204, [None] + [1.0] * 15), (205, [1.0] * 3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    want = components(len(x), lambda i, j: near[i, j])
    got = {r.vec_id: r for r in E.embedding_groups(table, strip_rows=25).collect()}
    assert [got[i].component_id for i in range(len(x))] == want
    assert [got[i].n_links for i in range(len(x))] == (near.sum(axis=1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(200, 206))
    assert E.embedding_groups(table.limit(0)).count() == 0


def test_only_lines_of_several_sites_go(spark):
    shared, own = "a licence line that many sites carry", "a line that only one site repeats"
    rows = [(i, f"{shared}\n{own if i % 4 == 0 else f'text number {i} of its own'}", f"s{i % 4}") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in L.remove_boilerplate(docs).collect()}
    assert got[0].text == rows[0][1] and got[0].removed_lines == 0
    assert all(got[i].text == rows[i][1].split("\n")[1] and got[i].removed_lines == 1 for i in range(1, 12))


def test_line_removal_keeps_odd_rows(spark, odd):
    out = L.remove_boilerplate(odd)
    assert out.columns == [*odd.columns, "removed_lines"]
    assert out.count() == odd.count() and L.remove_boilerplate(odd.limit(0)).count() == 0
    kept = [r.text for r in out.where("text like 'one%'").collect()]
    assert len(kept) == 3  # two sites are too few
