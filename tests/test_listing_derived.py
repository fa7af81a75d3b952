"""Jobs built on listing rows, checked against plain-Python versions over the same Spark-parsed rows."""

from collections import Counter, defaultdict

import pytest

from qa_analytics.plans import crawl_jobs as C


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def rows(spark, root):
    return C.listing_rows(spark, root).collect()


def _doctor_id(href):
    if href is None or "=" not in href:
        return None
    return href.split("=")[1]


def test_recent_rows_follow_the_three_character_rule(spark, root, rows):
    want = Counter(
        (r.std_day, r.page_no, r.row_no, _doctor_id(r.doctor_href), "https://qa.example/" + r.href if r.href else None)
        for r in rows if r.answered_text is not None and r.answered_text[:3] != "202"
    )
    got = Counter((r.std_day, r.page_no, r.row_no, r.qus_doc_id, r.detail_url) for r in C.recent_listing_rows(spark, root).collect())
    assert got == want and sum(want.values()) > 0


def test_repeated_questions(spark, root, rows):
    groups = defaultdict(list)
    for r in rows:
        if r.href is not None:
            groups[(r.std_day, r.href)].append(r.doctor_href)
    want = {k: (len(v), sorted({d for d in v if d is not None})) for k, v in groups.items() if len(v) >= 2}
    got = {(r.std_day, r.href): (r.n_rows, list(r.doctors)) for r in C.repeated_question_listings(spark, root).collect()}
    assert got == want and want


def test_shared_question_groups_match_union_find(spark, root, rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    members = defaultdict(set)
    for r in rows:
        doc = _doctor_id(r.doctor_href)
        if r.href is not None and doc is not None:
            members[(r.std_day, r.href)].add(doc)
    linked = set()
    for docs in members.values():
        docs = sorted(docs)
        for d in docs[1:]:
            linked.update((docs[0], d))
            a, b = find(docs[0]), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(set)
    for d in linked:
        groups[find(d)].add(d)
    want = {d: (min(g), len(g)) for g in groups.values() for d in g}
    got = {r.qus_doc_id: (r.group_id, r.group_size) for r in C.doctor_shared_question_groups(spark, root).collect()}
    assert got == want and want


def test_attach_detail_pairs_each_recent_row_once(spark, root):
    recent = C.recent_listing_rows(spark, root).collect()
    pages = {(r.std_day, r.url) for r in C.detail_parts(spark, root).collect()}
    got = {(r.std_day, r.page_no, r.row_no): r.matched for r in C.attach_detail(spark, root).collect()}
    assert len(got) == len(recent)
    assert got == {(r.std_day, r.page_no, r.row_no): (r.std_day, r.detail_url) in pages for r in recent}
