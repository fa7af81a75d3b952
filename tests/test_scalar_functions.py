"""Hand-written cases for the cleaning, recency, link and status expressions."""

import pytest
from pyspark.sql import functions as F
from qa_analytics.functions import text as X
from qa_analytics.sources import responses as R

ZWSP = "\u200b"
NBSP = "\u00a0"

# (editor paragraphs, legacy paragraphs, expected answer); None is an error row.
ANSWER_CASES = [
    (["a", "b"], None, "a b"),
    (["a", " ", "b"], None, "a b"),
    (["a", ZWSP, "b"], None, "a  b"),
    ([f"a{NBSP}b"], None, "ab"),
    (["a"], ["z"], "a"),
    ([], ["z"], ""),
    (None, ["a", " ", "b"], "a b"),
    (None, [], ""),
    (["a", None, "c"], ["a", "b", "c"], "a a b c"),
    (["a", None], None, None),
    (None, None, None),
]


def test_answer_assembly_cases(spark):
    df = spark.createDataFrame(
        [(i, e, l) for i, (e, l, _) in enumerate(ANSWER_CASES)], "i int, editor array<string>, legacy array<string>"
    )
    got = dict(
        df.select("i", X.assemble_answer(X.choose_paragraphs(F.col("editor"), F.col("legacy"))).alias("a")).collect()
    )
    assert got == {i: want for i, (_, _, want) in enumerate(ANSWER_CASES)}


def test_recency_is_three_untrimmed_characters(spark):
    cases = {"2022.10.16.": False, "3분 전": True, "2019.01.01.": True, "2030.01.01.": True, " 2022.10.16.": True, "": True}
    df = spark.createDataFrame(list(cases.items()), "t string, want boolean")
    rows = df.select("want", X.answer_time_is_recent(F.col("t")).alias("got")).collect()
    assert all(r.want == r.got for r in rows)


def test_detail_url_concatenates_as_is(spark):
    row = spark.range(1).select(X.detail_url(F.lit("/x"), "https://qa.example/").alias("u")).first()
    assert row.u == "https://qa.example//x"


def test_doctor_id_is_piece_after_first_equals(spark):
    cases = [("/p?u=D7", "D7"), ("/p?u=ab%3D&x=1", "ab%3D&x"), ("/p?u=ab==", "ab"), ("/p?u=", ""), ("/p", None)]
    df = spark.createDataFrame(cases, "href string, want string")
    rows = df.select("want", X.doctor_id(F.col("href")).alias("got")).collect()
    assert [(r.want, r.got) for r in rows] == [(w, w) for _, w in cases]


def test_question_content_deletes_layout_chars_and_marks_missing(spark):
    df = spark.createDataFrame([("a\n\tb",), ("",), (None,), ("a\rb",)], "q string")
    got = [r.c for r in df.select(X.question_content(F.col("q")).alias("c")).collect()]
    assert got == ["ab", "", "No Content", "a\rb"]


def test_status_check_accepts_only_200(spark):
    df = spark.createDataFrame([(200,), (204,), (500,), (None,)], "status int")
    rows = R.check_status(df).orderBy(F.col("status").asc_nulls_last()).collect()
    assert [(r.status, r.accepted, r.reason) for r in rows] == [
        (200, True, None),
        (204, False, "status 204"),
        (500, False, "status 500"),
        (None, False, "no status"),
    ]


def test_strict_status_check_fails_on_rejected_row(spark):
    df = spark.createDataFrame([(200,), (500,)], "status int")
    with pytest.raises(Exception, match="rejected response"):
        R.check_status(df, mode="strict").collect()


def test_normalize_text_is_idempotent_and_form_blind(spark):
    nfd = "e\u0301 \t x\u200b y\u00a0 "
    nfc = "\u00e9 \t x\u200b y\u00a0 "
    df = spark.createDataFrame([(nfd,), (nfc,), (None,)], "t string")
    once = df.select(X.normalize_text(F.col("t")).alias("t"))
    twice = once.select(X.normalize_text(F.col("t")).alias("t"))
    assert [r.t for r in once.collect()] == ["\u00e9 x y", "\u00e9 x y", None]
    assert once.collect() == twice.collect()
