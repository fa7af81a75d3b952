"""Approximate and sampled reports checked against exact answers computed from the same rows."""

import hashlib
import math
import unicodedata
from collections import Counter, defaultdict

import pytest
import regex

from qa_analytics.plans import warehouse_reports as W
from qa_analytics.sources.tables import load


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def _category(value):
    return None if value is None else value.strip()


def test_distinct_doctor_estimates(spark, root):
    exact = defaultdict(set)
    for r in load(spark, root, "qa_archive").where("qus_doc_id IS NOT NULL").collect():
        exact[(r.std_day, _category(r.qus_dir))].add(r.qus_doc_id)
        exact[(r.std_day, "ALL")].add(r.qus_doc_id)
    got = {(r.std_day, r.category): r.est_doctors for r in W.approx_distinct_doctors_by_day(spark, root).collect()}
    assert set(got) == set(exact)
    for key, ids in exact.items():
        n = len(ids)
        assert got[key] == n if n < 10 else abs(got[key] - n) <= 0.05 * n, key


def test_answer_length_quantiles(spark, root):
    lengths = defaultdict(list)
    for r in W.warehouse_dedup_job(spark, root).where("qus_answer IS NOT NULL").collect():
        lengths[_category(r.qus_dir)].append(len(unicodedata.normalize("NFC", r.qus_answer)))
    rows = {r.category: r for r in W.approx_answer_length_quantiles(spark, root).collect()}
    assert set(rows) == set(lengths)
    for cat, values in lengths.items():
        values.sort()
        n = len(values)
        assert rows[cat].n == n
        for q, got in ((0.5, rows[cat].p50), (0.9, rows[cat].p90), (0.99, rows[cat].p99)):
            assert got in values, (cat, q)
            first = values.index(got) + 1
            last = n - values[::-1].index(got)
            target = q * n
            nearest = min(max(target, first), last)
            assert abs(nearest - target) <= 0.01 * n + 1, (cat, q, got)


def test_stratified_sample_bounds(spark, root):
    population = Counter()
    rows = W.warehouse_dedup_job(spark, root)
    tagged = W.dep.tag_departments(rows, load(spark, root, "department_keywords"))
    columns = ["dept_code", "std_day", "qus_doc_id", "qus_title", "qus_answer"]
    for r in tagged.select(*columns).collect():
        population[tuple(r)] += 1
    sample = Counter(tuple(r) for r in W.stratified_sample_by_department(spark, root).select(*columns).collect())
    assert not sample - population
    sizes = Counter(k[0] for k in population.elements())
    drawn = Counter(k[0] for k in sample.elements())
    for dept, n in sizes.items():
        mean, sd = 0.01 * n, math.sqrt(n * 0.01 * 0.99)
        assert drawn[dept] >= 1
        assert abs(drawn[dept] - mean) <= 4 * sd + 1, dept
    again = Counter(tuple(r) for r in W.stratified_sample_by_department(spark, root).select(*columns).collect())
    assert again == sample


def _terms(text):
    text = unicodedata.normalize("NFC", text).replace("\u200b", "")
    text = regex.sub("[\u00a0\t\n\r]", " ", text)
    text = regex.sub(" {2,}", " ", text).strip().lower()
    return [t for t in regex.split(r"[^\p{L}\p{Nd}]+", text) if t]


def test_top_terms_cover_heavy_hitters(spark, root):
    tagged = W.dep.tag_departments(load(spark, root, "qa_archive"), load(spark, root, "department_keywords"))
    counts = defaultdict(Counter)
    for r in tagged.where("qus_answer IS NOT NULL").select("dept_code", "qus_answer").collect():
        counts[r.dept_code].update(_terms(r.qus_answer))
    got = {(r.dept_code, r.term): r.est_n for r in W.approx_top_terms(spark, root).collect()}
    assert got
    for dept, terms in counts.items():
        total = sum(terms.values())
        for term, n in terms.items():
            if n >= 0.005 * total:
                assert (dept, term) in got, (dept, term)
            if (dept, term) in got:
                assert n >= 0.004 * total and abs(got[(dept, term)] - n) <= 0.001 * total, (dept, term)
    assert all(dept in counts for dept, _ in got)


def test_near_duplicates_against_all_pairs(spark, root):
    texts = {r.qus_answer for r in W.normalize_qa_text(spark, root).collect() if r.qus_answer and len(r.qus_answer) >= 50}
    sets = sorted(((len(sh), h, sh) for h, sh in (
        (hashlib.sha256(t.encode()).hexdigest(), {t[i:i + 5] for i in range(len(t) - 4)}) for t in texts)))
    want = {}
    for i, (na, ha, sa) in enumerate(sets):
        for nb, hb, sb in sets[i + 1:]:
            if na < 0.7 * nb:  # Jaccard is at most na / nb, so no later set can reach 0.7
                break
            sim = len(sa & sb) / len(sa | sb)
            if sim >= 0.7:
                want[tuple(sorted((ha, hb)))] = sim
    got = {(r.hash_a, r.hash_b): r.similarity for r in W.near_duplicate_answers(spark, root).collect()}
    assert all(k in want and abs(got[k] - want[k]) < 1e-9 for k in got)
    high = [k for k, s in want.items() if s >= 0.9]
    assert high and sum(k in got for k in high) >= 0.95 * len(high)
