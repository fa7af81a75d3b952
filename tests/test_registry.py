"""Registry jobs against a plain-Python brute force over the same responses, and payload cases."""

import ast
import datetime as dt
import html
import json
import re
import tempfile
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from qa_analytics.operators import registry as G
from qa_analytics.plans import registry_jobs as J
from qa_analytics.schemas import REGISTRY_RESPONSES

ATTRS = ["INST_NM", "CITY_NM", "ADDR", "TEL_NO", "BED_CNT", "OPEN_DE"]
COMPARED = ATTRS + ["LAT", "LON"]


def _payload(body):
    if body.lstrip().startswith("<"):
        m = re.search(r"<p>(.*?)</p>", body, re.S)
        return html.unescape(m.group(1)) if m else None
    return body


def _parse(text):
    try:
        return json.loads(text)
    except ValueError:
        pass
    try:
        return ast.literal_eval(text.strip())
    except (ValueError, SyntaxError):
        return None


def _as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, ensure_ascii=False, separators=(",", ":"))
    return json.dumps(v)


def _rows_of(body):
    obj = _parse(_payload(body)) if body is not None else None
    root = obj.get("AsembyStus") if isinstance(obj, dict) else None
    if not isinstance(root, list) or len(root) < 2 or not isinstance(root[1], dict):
        return None
    rows = root[1].get("row")
    return rows if isinstance(rows, list) else None


def _brute_table(root):
    responses = pq.read_table(f"{root}/registry_responses.parquet").to_pylist()
    best = {}
    for r in responses:
        if r["status"] == 200:
            key = (r["std_day"], r["url"])
            if key not in best or (r["fetched_at"], r["request_id"]) > (best[key]["fetched_at"], best[key]["request_id"]):
                best[key] = r
    table = []
    for r in best.values():
        rows = _rows_of(r["body"]) if r["body"] is not None else None
        page = int(re.search(r"[?&]pIndex=(\d+)", r["url"]).group(1))
        for pos, fields in enumerate(rows or []):
            table.append({"std_day": r["std_day"], "page_index": page, "pos": pos,
                          **{k: _as_text(v) for k, v in fields.items()}})
    return table


def _snapshots(table):
    snap = {}
    for r in table:
        if r.get("INST_CD") is None:
            continue
        key = (r["std_day"], r["INST_CD"])
        if key not in snap or (r["page_index"], r["pos"]) > (snap[key]["page_index"], snap[key]["pos"]):
            snap[key] = r
    return snap


def _changes(snap):
    days = sorted({d for d, _ in snap})
    out = Counter()
    for prev, cur in zip(days, days[1:]):
        old = {c: r for (d, c), r in snap.items() if d == prev}
        new = {c: r for (d, c), r in snap.items() if d == cur}
        for code in new.keys() - old.keys():
            out[(prev, cur, code, "added", None, None, None)] += 1
        for code in old.keys() - new.keys():
            out[(prev, cur, code, "removed", None, None, None)] += 1
        for code in new.keys() & old.keys():
            for col in COMPARED:
                a, b = old[code].get(col), new[code].get(col)
                if a != b:
                    out[(prev, cur, code, "changed", col, a, b)] += 1
    return out


def _history(snap):
    days = sorted({d for d, _ in snap})
    index = {d: i for i, d in enumerate(days)}
    per_code = defaultdict(list)
    for (d, code), r in snap.items():
        per_code[code].append((index[d], tuple(r.get(a) for a in ATTRS)))
    out = Counter()
    for code, seq in per_code.items():
        seq.sort()
        start = 0
        for i in range(1, len(seq) + 1):
            if i == len(seq) or seq[i][0] != seq[i - 1][0] + 1 or seq[i][1] != seq[i - 1][1]:
                last = seq[i - 1][0]
                valid_to = days[last + 1] if last + 1 < len(days) else None
                out[(code, days[seq[start][0]], valid_to) + seq[start][1]] += 1
                start = i
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale_root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_registry_table_matches_brute_force(spark, scale_root):
    want = _brute_table(scale_root)
    got = J.registry_table(spark, scale_root)
    keys = [c for c in got.columns if c not in ("std_day", "page_index", "pos")]
    assert set(keys) == {k for r in want for k in r} - {"std_day", "page_index", "pos"}
    rows = [r.asDict() for r in got.collect()]
    assert Counter(tuple(r.get(k) for k in got.columns) for r in want) == Counter(tuple(r[k] for k in got.columns) for r in rows)
    assert len(rows) > 0


def test_changes_history_and_cities_match_brute_force(spark, scale_root):
    snap = _snapshots(_brute_table(scale_root))
    changes = J.registry_changes(spark, scale_root).collect()
    assert Counter(tuple(r) for r in changes) == _changes(snap)
    history = J.registry_history(spark, scale_root).select("INST_CD", "valid_from", "valid_to", *ATTRS).collect()
    assert Counter(tuple(r) for r in history) == _history(snap)
    cities = defaultdict(lambda: [set(), 0, 0])
    for (d, code), r in snap.items():
        c = cities[(d, r.get("CITY_NM"))]
        c[0].add(code)
        beds = r.get("BED_CNT")
        if beds is not None and re.fullmatch(r"-?\d+", beds):
            c[1] += 1
            c[2] += int(beds)
    want = Counter((d, city, len(v[0]), v[1], v[2]) for (d, city), v in cities.items())
    assert Counter(tuple(r) for r in J.registry_city_summary(spark, scale_root).collect()) == want


def test_latest_snapshot_matches_brute_force(spark, scale_root):
    table = [r for r in _brute_table(scale_root) if r.get("INST_CD") is not None]
    last_day = max(r["std_day"] for r in _brute_table(scale_root))
    best = {}
    for r in table:
        k = (r["std_day"], r["page_index"], r["pos"])
        if r["INST_CD"] not in best or k > best[r["INST_CD"]][0]:
            best[r["INST_CD"]] = (k, r)
    want = Counter((c, r["std_day"], *[r.get(a) for a in ATTRS], r["std_day"] == last_day) for c, (_, r) in best.items())
    got = J.registry_latest_snapshot(spark, scale_root).select("INST_CD", "last_day", *ATTRS, "present_on_last")
    assert Counter(tuple(r) for r in got.collect()) == want


ROW = '{"INST_CD": "A", "BED_CNT": 3, "LAT": 37.50, "NOTE": null}'
PAYLOAD_CASES = [
    (200, '{"AsembyStus": [{"head": [{"list_total_count": 7}]}, {"row": [' + ROW + "]}]}", "rows", 1, 7),
    (200, "{'AsembyStus': [{'head': []}, {'row': [{'INST_CD': 'B', 'INST_NM': \"St Mary's\"}]}]}", "rows", 1, None),
    (200, "<html><body><p>{&quot;AsembyStus&quot;: [{}, {&quot;row&quot;: []}]}</p></body></html>", "empty", 0, None),
    (200, '{"other": 1}', "no_root", None, None),
    (200, '{"AsembyStus": [{"head": []}]}', "no_root", None, None),
    (200, "not json at all", "unparsable", None, None),
    (500, '{"AsembyStus": []}', "no_body", None, None),
    (200, None, "no_body", None, None),
]


def test_payload_outcomes(spark):
    rows = [(i, dt.date(2024, 1, 1), s, b, "https://r/x?pIndex=1") for i, (s, b, *_) in enumerate(PAYLOAD_CASES)]
    df = spark.createDataFrame(rows, "request_id long, std_day date, status int, body string, url string")
    parsed = G.parse_payloads(df)
    got = {r.request_id: (r.outcome, r.n_rows, r.total) for r in parsed.collect()}
    assert got == {i: tuple(c[2:]) for i, c in enumerate(PAYLOAD_CASES)}
    fields = {r.request_id: r.fields for r in G.registry_rows(parsed, ["request_id"]).collect()}
    assert fields[0] == {"INST_CD": "A", "BED_CNT": "3", "LAT": "37.5", "NOTE": None}
    assert fields[1] == {"INST_CD": "B", "INST_NM": "St Mary's"}


def test_registry_extraction_quarantines_or_fails(spark):
    root = tempfile.mkdtemp(prefix="registry-")
    at = dt.datetime(2024, 1, 1, 9)
    good = '{"Other": [{"head": []}, {"row": [{"INST_CD": "A", "CITY_NM": "X"}]}]}'
    # Made-up responses: one good payload under a custom root key, one broken body.
    rows = [(1, dt.date(2024, 1, 1), "https://r/x?pIndex=1", 200, at, good),
            (2, dt.date(2024, 1, 1), "https://r/x?pIndex=2", 200, at, "{broken")]
    spark.createDataFrame(rows, REGISTRY_RESPONSES).write.parquet(f"{root}/registry_responses.parquet")
    out = tempfile.mkdtemp(prefix="registry-out-") + "/"
    table = J.registry_extraction(spark, root, out, root_key="Other")
    assert [(r.INST_CD, r.CITY_NM) for r in table.collect()] == [("A", "X")]
    assert [(r.request_id, r.reason) for r in spark.read.parquet(out + "quarantine").collect()] == [(2, "unparsable")]
    with pytest.raises(ValueError, match="registry extraction failed"):
        J.registry_extraction(spark, root, tempfile.mkdtemp(prefix="registry-out-") + "/", root_key="Other", on_error="fail")
