"""Near-duplicate embedding vectors: int8 tile products with rigorous error bounds.

Distinct vectors are scaled to unit length, quantised to 8-bit integers and dealt
into strips of a few thousand. Each pair of strips is one tile: a single product
of small integers gives an approximate cosine for every pair in it. The rounding
error of each vector is known exactly, and by Cauchy-Schwarz it bounds how far
the approximation can be off, so only pairs whose upper bound reaches the
threshold are computed again in double precision. No pair at or above the
threshold is missed and none below it is linked.

Every vector meets every other, so work grows with the square of the number of
distinct vectors. It is split into equal tiles of bounded memory, and a tile
returns one row per vector, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qa_analytics.llm.common import stored
from qa_analytics.operators.graph import connected_components
from qa_analytics.sources.tables import load

THRESHOLD = 0.95
#: Distinct vectors in a strip; a tile holds two strips.
STRIP_ROWS = 8192
#: Rows of a tile multiplied at a time.
BLOCK_ROWS = 1024


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit rows -> (8-bit integers, scale per row, length of each row's rounding error)."""
    scale = np.abs(x).max(axis=1) / 127
    q = np.rint(x / scale[:, None]).astype(np.int8)
    return q, scale, np.linalg.norm(x - q * scale[:, None], axis=1)


def unit_rows(vectors) -> np.ndarray:
    """Rows scaled to length one in double precision, safe for very large and very small components."""
    x = np.array([np.asarray(v, dtype=np.float64) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j) with a[i] . b[j] >= threshold, a block of ``a`` at a time."""
    qb, sb, eb = quantise(b)
    # Products of 8-bit integers summed over up to 1,040 components stay below 2 ** 24, exact in float32.
    kind = np.float32 if a.shape[1] <= 1040 else np.float64
    turned = qb.T.astype(kind)
    for at in range(0, len(a), BLOCK_ROWS):
        part = a[at : at + BLOCK_ROWS]
        qa, sa, ea = quantise(part)
        near = (qa.astype(kind) @ turned) * sa[:, None].astype(np.float32) * sb[None, :].astype(np.float32)
        # |x.y - x'.y'| <= |y - y'| + |x - x'| |y'|; the last term covers the float32 scaling.
        slack = eb[None, :] + ea[:, None] * (1 + eb[None, :]) + 1e-5
        i, j = np.nonzero(near >= threshold - slack)
        exact = np.einsum("ij,ij->i", part[i], b[j]) >= threshold
        yield i[exact] + at, j[exact]


class _Groups:
    """Union-find over the vectors of one tile."""

    def __init__(self, n: int) -> None:
        self.parent = np.arange(n)

    def roots(self) -> np.ndarray:
        while True:
            up = self.parent[self.parent]
            if np.array_equal(up, self.parent):
                return up
            self.parent = up

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            root = self.roots()
            a, b = root[a], root[b]
            low, high = np.minimum(a, b), np.maximum(a, b)
            apart = low != high
            a, b = low[apart], high[apart]
            np.minimum.at(self.parent, b, a)


def _tile(threshold: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows[rows["side"] == 0]
        second = rows[rows["side"] == 1]
        same = not len(second)
        other = first if same else second
        out = pd.DataFrame({"rep": [], "links": [], "hub": []}).astype("int64")
        if not len(first):
            return out
        x = unit_rows(first["v"])
        y = x if same else unit_rows(other["v"])
        n = len(x)
        weight_x, weight_y = first["copies"].to_numpy(), other["copies"].to_numpy()
        links = np.zeros(n + (0 if same else len(y)), dtype=np.int64)
        groups = _Groups(len(links))
        for i, j in close_pairs(x, y, threshold):
            if same:
                i, j = i[i != j], j[i != j]
                np.add.at(links, i, weight_y[j])
            else:
                np.add.at(links, i, weight_y[j])
                j = j + n
                np.add.at(links, j, weight_x[i])
            groups.link(i, j)
        reps = first["rep"].to_numpy() if same else np.concatenate([first["rep"], other["rep"]])
        hit = np.nonzero(links)[0]
        return pd.DataFrame({"rep": reps[hit], "links": links[hit], "hub": reps[groups.roots()[hit]]})

    return run


def embedding_groups(
    vectors: DataFrame, threshold: float = THRESHOLD, strip_rows: int = STRIP_ROWS
) -> DataFrame:
    """``vectors(vec_id, embedding)`` -> ``(vec_id, n_links, component_id, kept)``, one row per input row.

    ``n_links`` counts the other rows whose cosine with this one is at least
    ``threshold``, repeated vectors included; ``component_id`` is the smallest
    ``vec_id`` that links reach. Vectors that are null, empty, zero or hold a null
    or non-finite component have no links and are their own component. Vectors of
    different lengths are never linked. A null ``vec_id`` takes part in links;
    its ``kept`` is false.
    """
    v = F.transform("embedding", lambda c: c.cast("double"))
    sound = (
        F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
        & F.exists("embedding", lambda c: c != 0)
    )
    rows = vectors.select("vec_id", F.when(sound, v).alias("v"))
    distinct = (
        rows.where(F.col("v").isNotNull()).groupBy("v")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("rep", F.monotonically_increasing_id())
    )
    distinct = stored(distinct, "embeddings")
    strips = max(1, -(-distinct.count() // strip_rows))
    strip = F.pmod(F.xxhash64("rep"), F.lit(strips)).cast("int")
    dealt = distinct.select("rep", "copies", "v", F.size("v").alias("dims"), strip.alias("strip"))
    # Strip s is the first side of tiles (s, s..) and the second side of tiles (..s-1, s).
    side = F.when(F.col("strip") <= F.col("other"), 0).otherwise(1)
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(strips - 1)))).select(
        "rep", "copies", "v", "dims", side.alias("side"),
        F.least("strip", "other").alias("low"), F.greatest("strip", "other").alias("high"),
    )
    found = stored(
        tiles.groupBy("dims", "low", "high").applyInPandas(_tile(threshold), "rep long, links long, hub long"),
        "embedding-links",
    )
    linked = connected_components(found.select(F.col("rep").alias("src"), F.col("hub").alias("dst")))
    per_rep = (
        distinct.select("rep", "v", "copies", "first_id")
        .join(found.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left")
        .join(linked.select(F.col("node").alias("rep"), F.col("component").alias("group")), "rep", "left")
        .withColumn("group", F.coalesce("group", "rep"))
    )
    first = per_rep.groupBy("group").agg(F.min("first_id").alias("component_id"))
    label = per_rep.join(first, "group").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    out = rows.join(label, "v", "left")
    component = F.when(F.col("v").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return out.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and near-duplicate component of every embedding vector."""
    return embedding_groups(load(spark, sf_dir, "embeddings"))
