"""Hard inputs of the filtering operators, and every pipeline stage on odd rows."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from qa_analytics.llm import line_quality, line_spread, main_text, pseudonyms, toxicity


def test_long_runs_of_signs_do_not_break_the_patterns(spark):
    n = 1_000_000
    texts = ["a@b" + ".c" * (n // 2), *(sign * n for sign in (".", ":", "1", "a", "+", "A1", "-", "1-", "1.", "a:"))]
    docs = spark.createDataFrame([(i, t[:n]) for i, t in enumerate(texts)], "doc_id long, text string")
    assert pseudonyms.pseudonymise(docs).agg(F.sum(F.length("text"))).first()[0] > 0


def test_a_date_has_one_pseudonym_in_all_layouts(spark):
    days = spark.sql("SELECT explode(sequence(date'1980-01-01', date'1980-12-31')) d").select(
        *[F.date_format("d", layout).alias(layout[0]) for layout in ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy")]
    )
    new = days.select(*[pseudonyms.pseudonym(F.col(c), "k").alias(c) for c in days.columns]).collect()
    assert len({r.y for r in new}) == len(new) == 366
    assert all(r.y == "-".join(r.d.split(".")[::-1]) == "-".join([r.M[6:], r.M[:2], r.M[3:5]]) for r in new)


def test_numbers_that_are_no_cards_stay(spark):
    # Made-up: a time in milliseconds, a book number and a card number.
    docs = spark.createDataFrame([(1, "1700000000000 9783161484100 4111111111111111")], "doc_id long, text string")
    assert pseudonyms.pseudonymise(docs).first().text.split()[:2] == ["1700000000000", "9783161484100"]
    assert pseudonyms.pseudonymise(docs).first().replaced == 1


def test_short_lines_of_many_sites_go(spark):
    rows = [(i, f"Share on Facebook\nYes.\ntext {i}" if i < 8 else f"Share on Facebook\ntext {i}", f"s{i}") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_spread.remove_boilerplate(docs).collect()}
    assert got[0] == rows[0][1] and got[7] == "Yes.\ntext 7"
    assert all(got[i] == f"text {i}" for i in range(8, 50))


def test_spread_equals_distinct_sites(spark):
    draw = np.random.default_rng(2)
    lines = ["Short one", *(f"a longer line that is number {i}" for i in range(40))]
    rows = [(i, "\n".join(draw.choice(lines, 4)), f"s{draw.zipf(1.5) % 9}") for i in range(300)]
    sites = {x: {s for _, text, s in rows if x in text.split("\n")} for x in lines}
    gone = {x for x in lines if len(sites[x]) >= (5 if len(x) >= 20 else 15)}
    seen, want = set(), {}
    for i, text, _ in rows:
        want[i] = "\n".join(x for x in text.split("\n") if x not in gone or x not in seen)
        seen |= set(text.split("\n"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in line_spread.remove_boilerplate(docs, min_sites=5).collect()} == want


def test_marginals_equal_an_enumeration_of_all_labels():
    draw = np.random.default_rng(3)
    good, move = draw.normal(size=(1, 6)), draw.normal(size=(2, 2))
    weights = {
        labels: np.exp(sum((y - 0.5) * g for y, g in zip(labels, good[0])) + sum(move[a, b] for a, b in itertools.pairwise(labels)))
        for labels in itertools.product((0, 1), repeat=6)
    }
    p, _ = line_quality.marginals(good, move, np.array([6]))
    expected = [sum(w for y, w in weights.items() if y[i]) / sum(weights.values()) for i in range(6)]
    assert np.allclose(p[0], expected)


def test_junk_far_into_a_document_is_learned(spark):
    # Made-up documents: the bad ones have a hundred clean lines before their junk.
    clean = [f"This is sentence number {i}, written with some care." for i in range(100)]
    junk = ["$$$ ### 000 !!! @@@ ###"] * 200
    rows = [(i, "\n".join(clean if i % 2 else clean + junk), i % 2) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    score = line_quality.fit_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    assert score("\n".join(clean[:30])) > 0.7 > 0.3 > score("\n".join(junk))
    assert all(0 <= score(t) <= 1 for t in (None, "", "word " * 50_000, "line\n" * 20_000))


def test_reported_speech_counts_less_whatever_the_marks():
    lexicon = toxicity.Lexicon({"fool": 1.0})
    direct, *reported, after = (
        sum(toxicity.clause_scores(t, lexicon))
        for t in ("you fool", "he said you fool", 'he said, "you fool"', "he said: you fool", "he said. you fool")
    )
    assert all(r < direct for r in reported) and after == direct


@pytest.mark.parametrize("page", [
    "<body><datalist><option>a<option>b</datalist>{}</body>",
    "<html><head><title>t</title><meta charset=x>{}",
    "<div><select><option>a<option>b</select></div>{}",
    "<div><option>a<option>b</div>{}",
])
def test_text_after_unclosed_elements_is_found(page):
    found = main_text.PageTree(page.format("<p>Energy is <math><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></math>.</p>"))
    assert found.blocks == ["Energy is mc2."]


def test_every_stage_takes_odd_rows(spark, odd, scratch):
    folder = f"{scratch}/stages"
    spark.createDataFrame([(1, 0, 1)], "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        for docs in (odd, odd.limit(0)):
            out = stage(spark, docs, folder)
            assert name == "packing" or out.columns == odd.columns
            assert (out.count() > 0) == (docs.count() > 0)


def test_near_dedup_keeps_different_texts_whatever_their_ids(spark):
    words = [f"{c}{i}" for c in "abcde" for i in range(60)]
    texts = [" ".join(words[i * 60 : i * 60 + 60]) for i in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (9, texts[4]), (9, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted(rows[:5], key=str)
