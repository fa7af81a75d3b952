"""Complete versions of a table of files, and the switch from one to the next.

Files of a table are never changed or deleted. A write adds a folder of new ones,
which nobody reads yet, and then publishes a version: a small file that names every
folder that now makes up the table. It appears by one rename. So readers see either
the old table or the new one, a write that fails midway changes nothing, and a part
is dropped by leaving it out of the next version, whatever the size of the others.

A folder of partitioned files that was written without versions is taken over as it
is by the first write. Folders that the newest version no longer names stay on
storage for readers of older versions, until the owner of the table removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from qa_analytics.sources.storage import file_system, names_in, path_exists
from qa_analytics.sources.tables import rebalanced_by

#: Folders beside the table's own partitions; readers that list the table skip both.
VERSIONS, WRITES = "_versions", "_writes"


@dataclass(frozen=True)
class Version:
    """The folders that make up a table, relative to its own."""

    number: int
    schema: T.StructType
    parts: tuple[str, ...]


def latest(spark: SparkSession, path: str, partition_by: Iterable[str]) -> Version | None:
    """The newest version of the table under ``path``; none if nothing has been written there."""
    published = [name for name in names_in(spark, f"{path}/{VERSIONS}") if name.endswith(".json")]
    if published:
        name = max(published)
        text = spark.read.text(f"{path}/{VERSIONS}/{name}", wholetext=True).first()[0]
        found = json.loads(text)
        return Version(int(name.removesuffix(".json")), T.StructType.fromJson(found["schema"]), tuple(found["parts"]))
    names = [name for name in names_in(spark, path) if not name.startswith(("_", "."))]
    if not names:
        return None
    first = next(iter(partition_by), None)
    parts = [name for name in names if first and name.startswith(f"{first}=")]
    if len(parts) < len(names):
        raise ValueError(f"{path} holds files that are not partitioned by {first}")
    return Version(0, spark.read.parquet(path).schema, tuple(sorted(parts)))


def read(spark: SparkSession, path: str, version: Version) -> DataFrame:
    """The rows of one version."""
    frames = []
    for base, own in ((f"{path}/{WRITES}", True), (path, False)):
        parts = [f"{path}/{part}" for part in version.parts if part.startswith(f"{WRITES}/") == own]
        if parts:
            rows = spark.read.schema(version.schema).option("basePath", base).parquet(*parts)
            frames.append(rows.select(*version.schema.names))
    return reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], version.schema)


def add_files(rows: DataFrame, path: str, partition_by: Iterable[str]) -> list[str]:
    """Writes ``rows`` into a new folder of the table; returns its parts, which no version names yet."""
    spark, columns = rows.sparkSession, list(partition_by)
    folder = f"{WRITES}/write_id={uuid.uuid4().hex}"
    if not columns:
        rows.write.parquet(f"{path}/{folder}")
        return [folder]
    rebalanced_by(rows, *columns).write.partitionBy(*columns).parquet(f"{path}/{folder}")
    return [f"{folder}/{name}" for name in names_in(spark, f"{path}/{folder}") if name.startswith(f"{columns[0]}=")]


def publish(spark: SparkSession, path: str, after: Version | None, schema: T.StructType, parts: Iterable[str]) -> Version:
    """Makes ``parts`` the table. Fails, and changes nothing, if another write has published since ``after``."""
    version = Version(after.number + 1 if after else 1, schema, tuple(parts))
    target = f"{path}/{VERSIONS}/{version.number:010d}.json"
    draft = f"{path}/{VERSIONS}/.{uuid.uuid4().hex}"
    files, path_of = file_system(spark, path)
    out = files.create(path_of(draft), False)
    try:
        out.write(bytearray(json.dumps({"schema": schema.jsonValue(), "parts": version.parts}).encode()))
    finally:
        out.close()
    if path_exists(spark, target) or not files.rename(path_of(draft), path_of(target)):
        files.delete(path_of(draft), False)
        raise RuntimeError(f"another write has changed {path} in the meantime; nothing was published")
    return version
