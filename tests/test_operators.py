"""Operators checked against brute force on small inputs built here, odd rows included."""

import hashlib
import itertools
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from qa_analytics.operators import departments as dep
from qa_analytics.operators import doctors
from qa_analytics.operators import duplicates as dup
from qa_analytics.operators import envelopes as E
from qa_analytics.operators import graph as G
from qa_analytics.operators import sketches as S
from qa_analytics.schemas import RECORD_FIELDS

KEYWORDS = [
    (1, "internal_medicine", "내과"), (2, "orthopedics", "정형외과"), (3, "dermatology", "피부과"),
    (4, "ob_gyne", "산부인과"), (5, "neurosurgery", "신경외과"), (6, "ophthalmology", "안과"),
]


def _keywords(spark):
    return spark.createDataFrame(KEYWORDS, "dept_id int, dept_code string, keyword string")


def test_departments_are_literal_substrings(spark):
    answers = [("a", "내과나 피부과"), ("b", "불안과 우울"), ("c", "신경과"), ("d", None), ("e", "소화기내과"), ("e", "소화기내과")]
    recs = spark.createDataFrame(answers, "id string, qus_answer string")
    want = Counter([("a", "internal_medicine"), ("a", "dermatology"), ("b", "ophthalmology"),
                    ("e", "internal_medicine"), ("e", "internal_medicine")])
    inline = dep.tag_departments(recs, _keywords(spark)).select("id", "dept_code").collect()
    assert Counter(map(tuple, inline)) == want


def _record(i):
    # Made-up records; field 5 is the answer. Some fields are NULL on purpose.
    return tuple(None if (i + k) % 7 == 0 else f"f{k}-{i % 5}" for k in range(6))


def test_build_then_flatten_gives_back_each_day(spark):
    rows = [("2024-01-0%d" % (1 + i % 3),) + _record(i) for i in range(40)] + [("2024-01-01",) + _record(1)] * 3
    schema = "d string, " + ", ".join(f"{f} string" for f in RECORD_FIELDS)
    recs = spark.createDataFrame(rows, schema).withColumn("std_day", F.to_date("d")).drop("d")
    envs = E.build_envelopes(recs, max_records=4)
    assert envs.where(F.size("data") > 4).count() == 0
    flat = E.envelope_rows(envs).collect()
    assert Counter((str(r.std_day),) + tuple(r[f] for f in RECORD_FIELDS) for r in flat) == Counter(rows)
    by_day = {}
    for r in flat:
        by_day.setdefault(r.std_day, []).append(r.pos)
    for positions in by_day.values():
        assert sorted(positions) == list(range(len(positions)))
    meta = envs.select("meta.std_day", "meta.desc", "meta.cols").collect()
    assert {m.std_day for m in meta} == {"2024-01-01", "2024-01-02", "2024-01-03"}
    assert all(m.desc == E.DEFAULT_DESC and m.cols == E.DEFAULT_LABELS for m in meta)


def test_parse_sets_aside_bad_files_and_empty_data_gives_no_rows(spark):
    good = {"meta": {"desc": "d", "cols": {"qus_title": "t"}, "std_day": "2024-02-01"},
            "data": [{"qus_title": "x", "qus_answer": None}, {"qus_title": "y"}]}
    empty = {"meta": {"desc": "d", "cols": {}, "std_day": "2024-02-02"}, "data": []}
    files = [
        (1, "/l/std_day=2024-02-01/a.json", json.dumps(good, ensure_ascii=False)),
        (2, "/l/std_day=2024-02-02/b.json", json.dumps(empty)),
        (3, "/l/c.json", "{not json"),
        (4, "/l/d.json", json.dumps({"meta": {"std_day": "02/03/2024"}, "data": []})),
        (5, "/l/e.json", json.dumps({"meta": {"std_day": "2024-02-03"}, "data": "oops"})),
    ]
    one, other = files[0][2], files[1][2]
    # Made-up contents that hold more than one object, or something else.
    joined = [one + other, one + "," + other, one + " tail", one + "]", f"[{one}]", one.replace('"', "'"), one[:-1], "null", "", None]
    files += [(10 + i, "/l/f.json", text) for i, text in enumerate(joined)]
    files.append((6, "/l/g.json", other.replace('"cols": {}', '"cols": "text"')))
    parsed = E.parse_envelopes(spark.createDataFrame(files, "file_id long, path string, content string"))
    status = {r.file_id: (r.ok, r.reason) for r in parsed.select("file_id", "ok", "reason").collect()}
    assert status[1] == (True, None) and status[2] == (True, None)
    assert status[3] == (False, "unparsable")
    assert status[4] == (False, "bad_meta_std_day")
    assert status[5] == (False, "data_not_a_list")
    assert status[6] == (True, None)
    assert all(status[10 + i] == (False, "unparsable") for i in range(len(joined)))
    flat = E.flatten(parsed).collect()
    assert [(r.file_id, r.pos, r.qus_title) for r in sorted(flat, key=lambda r: r.pos)] == [(1, 0, "x"), (1, 1, "y")]


def _components_brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    return {n: min(ms) for ms in members.values() for n in ms}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(f"n{rnd.randrange(60):02d}", f"n{rnd.randrange(60):02d}") for _ in range(45)]
    edges += [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(30)]  # a long chain
    edges += [("z", "z"), ("n01", "n02"), ("n02", "n01")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in G.connected_components(df).collect()}
    assert got == _components_brute(edges)


def _shingles(t, k=5):
    return {t[i:i + k] for i in range(max(len(t) - k + 1, 1))}


def test_near_duplicates_match_brute_force(spark):
    rnd = random.Random(5)
    base = ["".join(rnd.choice("abcdefghij ") for _ in range(120)) for _ in range(6)]
    texts = []
    for b in base:
        texts.append(b)
        for _ in range(3):
            i = rnd.randrange(len(b))
            texts.append(b[:i] + rnd.choice("xyz") + b[i + 1:])
    texts += ["short text", base[0]]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {(r.hash_a, r.hash_b): r.similarity for r in dup.near_duplicates(df, threshold=0.7).collect()}
    distinct = {hashlib.sha256(t.encode()).hexdigest(): t for t in texts if len(t) >= 50}
    want = {}
    for (ha, ta), (hb, tb) in itertools.combinations(sorted(distinct.items()), 2):
        sa, sb = _shingles(ta), _shingles(tb)
        sim = len(sa & sb) / len(sa | sb)
        if sim >= 0.7:
            want[(ha, hb)] = sim
    assert all(abs(got[k] - want[k]) < 1e-12 for k in got)
    assert all(k in want for k in got)
    high = [k for k, s in want.items() if s >= 0.9]
    assert sum(k in got for k in high) >= 0.95 * len(high)


def test_distinct_doctor_sketch_is_close(spark):
    rows = [("2024-01-01", f" cat{i % 3} ", f"doc{i % 500}") for i in range(3000)] + [("2024-01-01", "cat0", None)]
    df = spark.createDataFrame(rows, "d string, qus_dir string, qus_doc_id string").withColumn("std_day", F.to_date("d"))
    got = {r.category: r.est_doctors for r in S.distinct_doctors_by_day(df).collect()}
    exact = {"cat0": len({i % 500 for i in range(3000) if i % 3 == 0}), "ALL": 500}
    for cat, n in exact.items():
        assert abs(got[cat] - n) <= 0.05 * n


def test_stratified_sample_is_reproducible_and_covers_every_stratum(spark):
    rows = [(f"s{i % 4}" if i < 400 else "tiny", i) for i in range(402)]
    df = spark.createDataFrame(rows, "stratum string, v int")
    a = S.stratified_sample(df, "stratum", 0.1, seed=9)
    b = S.stratified_sample(df.repartition(5), "stratum", 0.1, seed=9)
    assert sorted(a.collect()) == sorted(b.collect())
    assert {r.stratum for r in a.collect()} == {"s0", "s1", "s2", "s3", "tiny"}


def test_activity_streaks_take_earliest_of_equal_runs(spark):
    days = [1, 2, 3, 3, 5, 6, 7, 9]
    rows = [("D1", f"2024-01-{d:02d}") for d in days] + [("D2", "2024-02-29"), ("D2", "2024-03-01"), (None, "2024-01-01")]
    df = spark.createDataFrame(rows, "qus_doc_id string, d string").withColumn("std_day", F.to_date("d"))
    got = {r.qus_doc_id: r for r in doctors.activity_streaks(df).collect()}
    d1, d2 = got["D1"], got["D2"]
    assert (d1.active_days, d1.runs, d1.longest_streak, str(d1.streak_start), str(d1.streak_end)) == (
        7, 3, 3, "2024-01-01", "2024-01-03")
    assert (d2.active_days, d2.runs, d2.longest_streak) == (2, 1, 2)
    assert set(got) == {"D1", "D2"}


def test_connected_components_never_return_unsettled_labels(spark):
    chain = spark.createDataFrame([(f"c{i:02d}", f"c{i + 1:02d}") for i in range(40)], "src string, dst string")
    with pytest.raises(RuntimeError, match="did not settle"):
        G.connected_components(chain, max_rounds=1)
    assert {r.component for r in G.connected_components(chain).collect()} == {"c00"}
