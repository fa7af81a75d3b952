import hashlib
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from qa_analytics.llm import alignment, token_counts
from qa_analytics.llm.encoders import encoder

# Made-up fragments: letters, spaces of several kinds, marks, scripts without spaces, and pieces of special strings.
FRAGMENTS = [
    "a", " ", "  ", "\n", "\t", "'", "'s", "re", "ll", "don't", "1", "23", "é", "漢字", "。", "<|endoftext|>", "<|endof",
    "🙂", " the", "ing", "\xa0", "\x1c", "▁", "!", "...", "a" * 16, "Ω", "̈", "한국", "\x00", "　", "\x85", "|", "text|>",
]


@pytest.fixture(scope="module")
def files(tokenizers):
    return f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model"


def random_texts(n, seed=5):
    draw = random.Random(seed)
    return ["".join(draw.choices(FRAGMENTS, k=draw.randint(0, 150))) for _ in range(n)]


def test_spliced_chunks_hold_as_many_tokens_as_the_whole_text(files):
    libraries = (Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1]))
    whole = (lambda t: len(libraries[0].encode(t, add_special_tokens=False).ids), lambda t: len(libraries[1].encode(t)))
    draw = random.Random(3)
    for path, count in zip(files, whole):
        encode = encoder(path)
        for text in random_texts(1500):
            chunk, overlap = draw.choice([8, 20, 60]), draw.choice([1, 4, 8])
            assert token_counts.count_tokens(encode, text, chunk, overlap) == count(text), text


def test_counts_of_odd_rows(spark, odd, files):
    library = Tokenizer.from_file(files[0])
    rows = token_counts.token_counts(odd, files[0]).select("text", "n_bytes", "n_tokens").collect()
    assert len(rows) == odd.count()
    for text, n_bytes, n_tokens in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (n_bytes, n_tokens) == (len((text or "").encode()), len(ids))
    assert token_counts.token_counts(odd.limit(0), files[0]).count() == 0


def aligned_by_hand(texts, files):
    """For each text its ids, groups and links, from the ends that both token sequences have."""
    a, b = encoder(files[0], marks=False), encoder(files[1])
    plain = Tokenizer.from_file(files[0])
    plain.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=files[1])
    for text in texts:
        ids = (plain.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        tokens = [[e.tokens[i] for i in side] for e, side in zip((a, b), ids)]
        if not text or {b"".join(side) for side in tokens} != {f" {text}".encode()}:
            yield [], []
            continue
        ends = [list(accumulate(map(len, side))) for side in tokens]
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            k, m = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(",".join(map(str, ids[0][i:k])) + "|" + ",".join(map(str, ids[1][j:m])))
            links.append((ids[0][k - 1], ids[1][m - 1]))
            i, j = k, m
        yield groups, links


def test_alignment_equals_common_token_ends(spark, scratch, files):
    texts = [*random_texts(120), None, "", "one two", "one two", "word " * 5000]
    folder = f"{scratch}/aligned"
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    docs.repartition(4).write.parquet(f"{folder}/documents.parquet")
    expected = list(aligned_by_hand(texts, files))
    count = Counter(link for _, links in expected for link in links)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    for row in alignment.aligned_documents(spark, folder).collect():
        groups, links = expected[row.doc_id]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        assert (row.n_groups, row.n_links, row.groups_sha256) == (len(groups), len(links), digest)
        assert row.n_a == sum(g.split("|")[0].count(",") + 1 for g in groups)
        assert row.n_best == sum(count[x] == most[x[1]] for x in links)
        assert row.count_sum == sum(count[x] for x in links)


def test_overlaps_are_all_intersecting_pairs():
    draw = np.random.default_rng(1)
    for _ in range(50):
        cuts = [np.unique(np.append(draw.integers(1, 40, draw.integers(1, 20)), 40)) for _ in range(2)]
        a, b = (np.diff(c, prepend=0) for c in cuts)
        spans = [list(zip(c - n, c)) for c, n in zip(cuts, (a, b))]
        expected = [
            (i, j, p[1] == q[1]) for i, p in enumerate(spans[0]) for j, q in enumerate(spans[1]) if p[0] < q[1] and q[0] < p[1]
        ]
        assert list(zip(*(x.tolist() for x in alignment.overlaps(a, b)))) == expected
        groups = alignment.coalesced(a, b)
        assert groups[0][-1] == groups[1][-1] == len(np.intersect1d(*cuts)) - 1


def test_empty_texts_and_tables_align_to_nothing(spark, files):
    docs = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    rows = alignment.align_tokens(docs, *files).collect()
    assert [list(r)[1:] for r in rows] == [[[]] * 6] * 2
    assert alignment.align_tokens(docs.limit(0), *files).count() == 0
