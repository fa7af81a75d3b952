"""Properties over generated inputs: answer assembly against a plain-Python model, tagging against filters."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from qa_analytics.functions import text as X
from qa_analytics.operators import departments as dep
from qa_analytics.operators import doctors, duplicates, sketches
from qa_analytics.operators.warehouse import warehouse_dedup
from qa_analytics.sources.tables import load

ZWSP = "\u200b"
NBSP = "\u00a0"

paragraph = st.one_of(st.none(), st.sampled_from(["", " ", "a", "b c", ZWSP, f"x{NBSP}y", "  ", "\n"]))
paragraphs = st.one_of(st.none(), st.lists(paragraph, max_size=5))
legacy_paragraphs = st.one_of(st.none(), st.lists(paragraph.filter(lambda p: p is not None), max_size=4))


def _model(editor, legacy):
    """The two-layout rule written step by step: editor paragraphs up to the first one without a span, then legacy."""
    if editor is None:
        chosen = legacy
    elif None not in editor:
        chosen = editor
    else:
        chosen = None if legacy is None else editor[: editor.index(None)] + legacy
    if chosen is None:
        return None
    kept = [p for p in chosen if p != " "]
    return " ".join(p.replace(ZWSP, "").replace(NBSP, "") for p in kept)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(paragraphs, legacy_paragraphs), min_size=1, max_size=20))
def test_answer_assembly_matches_model(spark, cases):
    df = spark.createDataFrame(list(enumerate(cases)), "i int, c struct<editor: array<string>, legacy: array<string>>")
    got = df.select("i", X.assemble_answer(X.choose_paragraphs(F.col("c.editor"), F.col("c.legacy"))).alias("a"))
    assert dict(got.collect()) == {i: _model(e, l) for i, (e, l) in enumerate(cases)}


KEYWORDS = [(1, "im", "내과"), (2, "os", "정형외과"), (3, "de", "피부과"), (6, "op", "안과")]
answer = st.one_of(st.none(), st.lists(st.sampled_from(["내과", "정형외과", "피부", "과", "안", "불안과", "x", " "]), max_size=4).map("".join))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(answer, min_size=1, max_size=30), st.integers(min_value=1, max_value=5))
def test_one_pass_tagging_equals_union_of_filters(spark, answers, parts):
    recs = spark.createDataFrame([(i, a) for i, a in enumerate(answers)], "id int, qus_answer string").repartition(parts)
    keywords = spark.createDataFrame(KEYWORDS, "dept_id int, dept_code string, keyword string")
    tagged = Counter(tuple(r) for r in dep.tag_departments(recs, keywords).select("id", "dept_code").collect())
    union = Counter()
    for _, code, kw in KEYWORDS:
        union.update((r.id, code) for r in dep.filter_department(recs, kw).collect())
    assert tagged == union


def test_reports_do_not_depend_on_partitioning(spark, data_dir):
    root = f"{data_dir}/odd"
    keywords = load(spark, root, "department_keywords")
    depts = dep.load_departments(keywords)
    base = load(spark, root, "qa_archive")
    results = []
    for parts in (1, 3, 7):
        rows = base.repartition(parts)
        results.append([
            Counter(tuple(r) for r in df.collect())
            for df in (
                dep.department_daily_counts(rows, keywords),
                doctors.doctor_answer_counts(warehouse_dedup(rows), depts),
                duplicates.exact_duplicates(rows),
                sketches.distinct_doctors_by_day(rows),
                doctors.activity_streaks(rows),
            )
        ])
    assert results[0] == results[1] == results[2]
