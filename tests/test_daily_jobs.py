"""Single-day runs, repairs after late responses, the refetch queue, the full history and question matching."""

import datetime as dt
import random
from collections import Counter

import pytest

from qa_analytics.operators import questions, registry
from qa_analytics.schemas import RECORD_FIELDS
from qa_analytics.sources.tables import load


def _bag(rows):
    return Counter((r.std_day, *[r[f] for f in RECORD_FIELDS]) for r in rows)


def _files(spark, folder):
    return {r.path: r.modificationTime for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load(folder).select("path", "modificationTime").collect()}


def test_registry_series_name_their_missing_pages(spark):
    day, url = dt.date(2024, 1, 1), "https://r.example/F?Type=json&pIndex={}&pSize=2&region=1"
    # Made-up responses: page 2 came back empty, page 3 was never asked for, one URL has no page number.
    rows = [(day, url.format(1), 5, 2), (day, url.format(2), 5, 0), (day, "https://r.example/F?pSize=2", 1, 1)]
    latest = spark.createDataFrame(rows, "std_day date, url string, total long, n_rows int")
    failed = latest.limit(0).select("std_day", "url").union(
        spark.createDataFrame([(day, url.format(1).replace("region=1", "region=2"))], "std_day date, url string"))
    got = registry.completeness(latest.select("std_day", "url").union(failed), latest).collect()
    assert sorted((r.series[-8:], r.expected, r.received, r.missing_pages, r.complete) for r in got) == [
        ("region=1", 5, 2, [2, 3], False), ("region=2", None, 0, None, False)]


def test_most_similar_equals_brute_force(spark):
    rng = random.Random(5)
    # Made-up term sets over a small vocabulary, so that many overlap.
    draw = lambda n: {i: sorted(rng.sample("abcdefghijklmnop", rng.randint(1, 7))) for i in range(n)}
    new, known = draw(150), draw(200)
    schema = "key long, terms array<string>"
    got = questions.most_similar(
        spark.createDataFrame(list(new.items()), schema), spark.createDataFrame(list(known.items()), schema)).collect()
    alike = lambda a, b: len(set(a) & set(b)) / len(set(a) | set(b))
    best = {k: max(alike(t, other) for other in known.values()) for k, t in new.items()}
    assert {r.key: r.similarity for r in got} == pytest.approx({k: s for k, s in best.items() if s >= 0.5})
    assert all(alike(new[r.key], known[r.match]) == pytest.approx(r.similarity) for r in got)
