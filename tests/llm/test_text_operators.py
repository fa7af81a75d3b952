"""Packing, encoding, pseudonyms, fingerprints, page text and the learned scores."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from qa_analytics.llm import line_quality, main_text, merge_dropout, order_minhash, packing, pseudonyms, toxicity


def test_pieces_cover_documents_and_fill_sequences(spark, odd, tokenizers):
    path = f"{tokenizers}/{packing.TOKENIZER_FILE}"
    rows = packing.pack_documents(odd, path, window=64).collect()
    whole = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    texts = {r.doc_id: r.text or "" for r in odd.collect() if r.doc_id not in (1, None)}
    for doc_id, text in texts.items():
        ids = np.array(whole.encode(text, add_special_tokens=False).ids + [1])
        at = 0
        for r in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == packing.ids_crc32(ids[at : at + r.length])
            at += r.length
        assert at == len(ids)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0, *[n for _, n in parts[:-1]]]).tolist()
    assert sum(sum(n for _, n in p) < 64 for p in sequences.values()) <= 1
    assert packing.pack_documents(odd.limit(0), path).count() == 0


def test_combinations_use_up_the_histogram():
    lengths = np.array([10] * 30 + [54] * 30 + [20] * 5)
    groups, left = packing.plan(lengths, 64)
    assert len(groups) == 30 and all(lengths[g].sum() == 64 for g in groups)
    assert sorted(lengths[left]) == [20] * 5


def test_dropout_encoding_is_lossless_and_seeded(spark, odd, tokenizers):
    path = f"{tokenizers}/{merge_dropout.MODEL_FILE}"
    encoded = merge_dropout.encode_documents(odd, path)
    assert encoded.where("lossless").count() == odd.count()
    back = merge_dropout.decode_documents(encoded, path).collect()
    want = sorted((str(r.doc_id), r.text or "") for r in odd.collect())
    assert sorted((str(r.doc_id), r.text) for r in back) == want
    text = "international considerations"
    ids = {seed: merge_dropout.MergeDropout(path, 0.3, seed).encode(text).tolist() for seed in range(6)}
    assert len({tuple(i) for i in ids.values()}) > 1
    assert ids[2] == merge_dropout.MergeDropout(path, 0.3, 2).encode(text).tolist()


def test_each_occurrence_of_a_word_is_split_anew(tokenizers, monkeypatch):
    path = f"{tokenizers}/{merge_dropout.MODEL_FILE}"
    coder = merge_dropout.MergeDropout(path)
    text = "considerations " * 2000
    ids = coder.encode(text, 1)
    pieces = [coder.raw[i].decode() for i in ids.tolist()]
    splits = "|".join(pieces).split("| ")
    assert len(set(splits)) > 20 and coder.decode(ids.tolist()) == text
    assert ids.tolist() != coder.encode(text, 2).tolist()
    # Words merged side by side and one by one are split alike.
    monkeypatch.setattr(merge_dropout, "SHORT_CHARS", 0)
    assert coder.encode(text, 1).tolist() == ids.tolist()


def test_without_dropout_ids_are_those_of_the_vocabularys_own_encoder(tokenizers):
    path = f"{tokenizers}/{merge_dropout.MODEL_FILE}"
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(5)
    texts = [
        " ".join("".join(rng.choices("aeinorstlABz019.,-é語😀", k=rng.randint(1, 20))) for _ in range(rng.randint(1, 30)))
        for _ in range(400)
    ]
    coder = merge_dropout.MergeDropout(path, dropout=0.0)
    assert [i.tolist() for i in coder.encode_all(texts, range(400))] == model.encode(texts)
    # Texts encoded together or alone get the same ids, empty ones too.
    texts += ["", " ", "  a  b ", "▁", "x" * 5000]
    coder = merge_dropout.MergeDropout(path, dropout=0.4)
    together = coder.encode_all(texts, range(405))
    assert [i.tolist() for i in together] == [coder.encode(t, d).tolist() for d, t in enumerate(texts)]
    assert [coder.decode(i.tolist()) for i in together] == texts


def test_pseudonyms_keep_format_and_links(spark, odd):
    # Made-up personal data.
    texts = [
        "card 4111111111111111 and 2021-02-28", "4111111111111111!", "a.b@mail.example +1 (555) 555-0100 10.0.0.1",
        'password=abcdef123456 and 2021-02-30, 999.1.1.1, version 4.0.',
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in pseudonyms.pseudonymise(docs, "k").orderBy("doc_id").collect()]
    card = re.search(r"\d{16}", got[0])[0]
    digits = [int(c) for c in card[::-1]]
    assert (sum(digits[::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[1::2])) % 10 == 0
    assert card in got[1] and card != "4111111111111111"
    assert re.fullmatch(r"card \d{16} and \d{4}-\d\d-\d\d", got[0]) and "2021-02-28" not in got[0]
    assert re.fullmatch(r"[a-z]\.[a-z]@mail\.example \+1 \(\d{3}\) \d{3}-\d{4} \d+\.\d+\.\d+\.\d+", got[2])
    assert "abcdef" not in got[3] and got[3].endswith("2021-02-30, 999.1.1.1, version 4.0.")
    out = pseudonyms.pseudonymise(odd)
    assert sorted(map(str, out.drop("replaced").collect())) == sorted(map(str, odd.collect()))


def test_pseudonyms_of_other_layouts(spark):
    # Made-up personal data, each with the layout that its pseudonym must have.
    hidden = {
        "(555) 555-0100": r"\(\d{3}\) \d{3}-\d{4}", "555-555-0100": r"\d{3}-\d{3}-\d{4}", "555.555.0100": r"\d{3}\.\d{3}\.\d{4}",
        "+1 555 555 0100": r"\+1 \d{3} \d{3} \d{4}", "+49 30 1234567": r"\+49 \d\d \d{7}", "+4930123456": r"\+49\d{8}",
        "4111 1111 1111 1111": r"\d{4}( \d{4}){3}", "4111-1111-1111-1111": r"\d{4}(-\d{4}){3}", "3782 822463 10005": r"\d{4} \d{6} \d{5}",
        "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d", "GB29NWBK60161331926819": r"GB\d\dNWBK\d{14}",
        "2001:db8::1": "2001(:[0-9a-f]{4}){7}", "fe80:0:0:0:1:2:3:4": "fe80(:[0-9a-f]{4}){7}",
        "31.12.1985": r"\d\d\.\d\d\.\d{4}", "12/31/1985": r"\d\d/\d\d/\d{4}", "31/12/1985": r"(1[3-9]|[23]\d)/\d\d/\d{4}", "1985/12/31": r"\d{4}/\d\d/\d\d",
    }
    plain = ["std::max a::b", "12:30:45", "version 1.2.3", "1990 1991 1992 1993", "99.99.1985", "ISO 9001 2015"]
    docs = spark.createDataFrame([(i, f"at {t}, then") for i, t in enumerate([*hidden, *plain])], "doc_id long, text string")
    got = [r.text[3:-6] for r in pseudonyms.pseudonymise(docs, "k").orderBy("doc_id").collect()]
    for (value, layout), new in zip(hidden.items(), got):
        assert new != value and re.fullmatch(layout, new), (value, new)
    assert got[len(hidden):] == plain
    for iban in (g.replace(" ", "") for g in got if g[:2] in ("DE", "GB")):
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_number_and_date_permutations_are_one_to_one(spark):
    days = spark.range(5000).select(F.date_format(F.date_add(F.lit("1990-01-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd").alias("v"))
    assert days.select(pseudonyms._date(F.col("v"), "k")).distinct().count() == 5000
    numbers = spark.range(1000).select(F.lpad("id", 3, "0").alias("v"))
    assert numbers.select(pseudonyms.permuted_digits(F.col("v"), "k")).distinct().count() == 1000


def test_order_minhash_follows_order_and_edits(spark, odd):
    rng = random.Random(1)
    words = [f"w{rng.randrange(400)}" for _ in range(300)]
    half = " ".join(words[150:] + words[:150])
    rows = [(" ".join(words), " ".join(words)), (" ".join(words), " ".join(words[:280])), (" ".join(words), half), ("", "")]
    near = [r[0] for r in spark.createDataFrame(rows, "a string, b string").coalesce(1).select(
        order_minhash.likeness(order_minhash.fingerprint(F.col("a")), order_minhash.fingerprint(F.col("b")))
    ).collect()]
    assert near[0] == near[3] == 1 and near[1] > 0.6 and near[2] < near[1]
    out = order_minhash.edit_fingerprints(odd).collect()
    assert len(out) == odd.count()
    assert len({r.fingerprint for r in out if r.doc_id in (1, 5)}) == 1
    assert order_minhash.edit_fingerprints(odd.limit(0)).count() == 0


def test_an_edit_of_a_text_without_spaces_leaves_a_likeness(spark):
    rng = random.Random(3)
    text = "".join(chr(0x4E00 + rng.randrange(2000)) for _ in range(400))
    token = "".join(rng.choices("abcdefghij0123456789", k=400))
    rows = [(t, t[:300] + t[:100]) for t in (text, token)] + [(text, token)]
    near = [r[0] for r in spark.createDataFrame(rows, "a string, b string").coalesce(1).select(
        order_minhash.likeness(order_minhash.fingerprint(F.col("a")), order_minhash.fingerprint(F.col("b")))
    ).collect()]
    assert near[0] > 0.3 and near[1] > 0.3 and near[2] == 0


def test_rows_that_share_an_id_keep_one_order(spark):
    rows = [(i % 7, f"t{i}") for i in range(60)]
    got = [
        {(r.doc_id, r.text): r.next_text for r in order_minhash.with_next(
            spark.createDataFrame(some, "doc_id long, text string").repartition(parts), ["text"], {}
        ).collect()}
        for some, parts in ((rows, 1), (rows[::-1], 5))
    ]
    assert got[0] == got[1] and len(set(got[0].values())) == 60


def test_next_document_matches_a_sorted_list(spark):
    ids = sorted(random.Random(2).sample(range(10**6), 3000))
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    got = {r.doc_id: r.next_text for r in order_minhash.with_next(docs, ["text"], {}).collect()}
    assert got == {a: f"t{b}" for a, b in zip(ids, ids[1:] + ids[:1])}


def test_main_text_of_held_out_layouts():
    trees, rng, exact = main_text.train(), random.Random(77), 0
    for _ in range(150):
        page = main_text.PageTree(main_text.training_page(rng))
        text = main_text.decode(page, trees.log_odds(main_text.node_features(page)))
        exact += text == "\n".join(b for b in page.blocks if b.startswith("keep"))
    assert exact >= 0.9 * 150


def test_odd_pages(spark):
    article = "<article><h1>A &amp; B</h1><p>first  \n line, long enough.<p>second one.</article><footer>f</footer>"
    pages = ["<nav><a>m</a></nav>" + article, None, "", "<div>" * 2000, "<![foo[ <p", article]
    rows = spark.createDataFrame([(i if i else None, None, h) for i, h in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: r for r in main_text.extract_main_text(rows).collect()}
    assert got[None].text == "A & B\nfirst line, long enough.\nsecond one." and got[None].n_chars == 42
    assert [got[i].text for i in (1, 2, 3)] == [""] * 3 and len(got) == 6


def test_grammar_scores_clauses():
    lexicon = toxicity.Lexicon({"fool": 1.0})
    plain, target, negated, quoted = (
        sum(toxicity.clause_scores(t, lexicon)) for t in ("a fool", "you fool", "not a fool", "they said a fool")
    )
    assert negated < plain < target and quoted < target
    assert toxicity.clause_scores("kill the process", lexicon) == [] != toxicity.clause_scores("kill you", lexicon)


@pytest.mark.parametrize("query, label, folds, held, least", [
    (toxicity.toxicity_scores, "toxic", 3, 1, 0.9), (line_quality.quality_scores, "quality", 5, 0, 0.95),
])
def test_held_out_accuracy(spark, data_dir, query, label, folds, held, least):
    root = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    seen = query(spark, root).join(labels, "doc_id").where("held_out")
    right = seen.select(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right >= least


def test_scores_of_odd_rows_without_labels(spark, odd):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert toxicity.fit_toxicity(odd, none)("any text") == 0.0
    assert line_quality.fit_quality(odd, none)(None) == 1.0
