import hashlib
import zlib

from pyspark.sql import functions as F

from qa_analytics.llm import merkle

# Made-up rows: trees of 1, 3, 4 and 28 leaves, null sources and ids, repeated rows and a clashing column name.
ROWS = (
    [(i, "big", "en", 3, f"a\nb{i}", "x") for i in range(26)]
    + [(i, "four", None, None, None, "x") for i in range(100, 104)]
    + [(7, "é", "de", 1, "ü\n", "y"), (7, "é", "de", 1, "ü\n", "y"), (8, "é", "de", 0, "", None)]
    + [(None, "big", None, None, "\n\n", None), (None, "big", None, None, "", None), (50, None, "en", 5, "alone", "z")]
)
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(row, text):
    values = [*row[:4], text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves):
    """The root of a tree, and for each leaf the digests beside its path."""
    paths, below, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(level) > 1:
        parents, under = [], []
        for a in range(0, len(level), 3):
            run = level[a : a + 3]
            for k in range(len(run)):
                for leaf in below[a + k]:
                    paths[leaf].append((run[:k], run[k + 1 :]))
            parents.append(digest(*run))
            under.append(sum(below[a : a + 3], []))
        level, below = parents, under
    return level[0], paths


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for name in names:
        members = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, row_digest(r, r[4])))
        trees.append((members, *tree([row_digest(r, r[4]) for r in members])))
    root, upper = tree([subroot for _, subroot, _ in trees])
    out = []
    for (members, subroot, paths), above in zip(trees, upper):
        for row, path in zip(members, paths):
            text = row[4]
            if text is not None and zlib.crc32(str("" if row[0] is None else row[0]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            again = row_digest(row, text)
            for before, after in path + above:
                again = digest(*before, again, *after)
            proof = digest(*[d for before, after in path + above for d in before + after])
            out.append((row[0], row_digest(row, row[4]), subroot, root, proof, again, again == root))
    return out


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((v is not None, v) for v in r))


def test_manifest_equals_trees_built_in_memory(spark, scratch):
    folder = f"{scratch}/manifest"
    spark.createDataFrame(ROWS, SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
    got = merkle.dataset_manifest(spark, folder).collect()
    assert in_order(got) == in_order(expected(ROWS))
    assert 0 < sum(not r.verified for r in got) < len(got)


def test_empty_table_has_no_proofs(spark):
    none = spark.createDataFrame([], SCHEMA).withColumn("leaf", F.lit(b"x"))
    assert merkle.inclusion_proofs(none, "leaf", "source", "doc_id").count() == 0


def test_proof_binds_a_row_to_its_root(spark):
    rows = spark.range(40).select("id", (F.col("id") % 2).alias("g"), F.col("id").alias("tree"))
    rows = rows.withColumn("leaf", merkle.row_digest(F.col("id")))
    proven = merkle.inclusion_proofs(rows, "leaf", "g", "id")
    other = merkle.row_digest(F.col("id") + 1)
    good, bad = (merkle.folded(leaf, F.col("proof")) == F.col("root") for leaf in (F.col("leaf"), other))
    assert proven.select("tree", good.alias("good"), bad.alias("bad")).where("good and not bad").count() == 40
