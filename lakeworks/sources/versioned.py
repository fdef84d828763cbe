"""Tables that change together: every version is whole, and readers see one or the other.

Files are only ever added, below ``<root>/<table>/part=<id>/bucket=<n>``. A version is one small
JSON file in ``<root>/_versions`` that lists the parts each table consists of. It appears by a
rename, so a run that stops at any moment leaves the last version current, and what it had
written is never read. The folder has to be on storage whose renames are atomic.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSIONS = "_versions"
# Parts of one bucket before appending rewrites it.
MOST_PARTS = 16
PART, BUCKET = "part", "bucket"


@dataclass
class Change:
    """The next version while it is being written: by table, the parts that hold each bucket's rows.

    Each run that appends to a bucket adds a part; replacing a bucket leaves one. ``label`` is free
    text kept with the version.
    """

    number: int
    schemas: dict[str, str] = field(default_factory=dict)
    parts: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    label: str | None = None


class VersionedTables:
    """All tables below one folder. ``buckets`` divides the rows of keyed tables by a hash of the key."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self._made: set[str] = set()  # parts and versions written through this object
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        folder = self._path(f"{self.root}/{VERSIONS}")
        self._files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """The numbers of all versions, oldest first."""
        found = self._files.globStatus(self._path(f"{self.root}/{VERSIONS}/*.json")) or []
        return sorted(int(status.getPath().getName().removesuffix(".json")) for status in found)

    def labels(self) -> dict[int, str | None]:
        """The label of every version by its number."""
        if not self.versions():
            return {}
        content = self.spark.read.text(f"{self.root}/{VERSIONS}/*.json", wholetext=True)
        number = F.regexp_extract("_metadata.file_name", "^[0-9]+", 0).cast("int")
        return dict(sorted(map(tuple, content.select(number, F.get_json_object("value", "$.label")).collect())))

    def restore(self, version: int) -> int:
        """Make the tables of an earlier version current again, as a new version of the same files."""
        change = self.begin(version)
        change.label = self.labels()[version]
        return self.publish(change)

    def begin(self, version: int | None = None) -> Change:
        """What follows the latest version, starting from its tables or from those of ``version``."""
        numbers = self.versions()
        start = version if version is not None else max(numbers, default=0)
        if start == 0:
            return Change(1)
        lines = self.spark.read.text(f"{self.root}/{VERSIONS}/{start:012d}.json", wholetext=True).first()
        content = json.loads(lines["value"])
        return Change(numbers[-1] + 1, content["schemas"], content["parts"])

    def read(self, name: str, change: Change | None = None, buckets: list | None = None) -> DataFrame | None:
        """A table as of the latest version or of ``change``, or only some of its buckets; None if never written."""
        change = change or self.begin()
        if name not in change.schemas:
            return None
        wanted = None if buckets is None else set(map(str, buckets))
        folders = [f"{self.root}/{name}/{PART}={part}/{BUCKET}={bucket}" for bucket, parts in change.parts[name].items()
                   for part in parts if wanted is None or bucket in wanted]
        schema = StructType.fromDDL(change.schemas[name])
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*folders)
        return rows.select(*[F.col(f"`{field}`") for field in schema.names])

    def bucket(self, *keys: str) -> Column:
        """The bucket of a row of a keyed table."""
        return F.pmod(F.xxhash64(*keys), F.lit(self.buckets)).cast("int")

    def append(self, change: Change, name: str, rows: DataFrame, by: str | None = None) -> DataFrame:
        """Add rows to a table, whose buckets are the values of ``by``; returns them as written.

        Buckets that have come to consist of many parts are rewritten as one.
        """
        bucket = F.lit(0) if by is None else F.col(by)
        written = self._write(change, name, rows, bucket, spread=by is not None)
        crowded = [b for b, parts in change.parts[name].items() if len(parts) > MOST_PARTS]
        if crowded:
            self._write(change, name, self.read(name, change, crowded), bucket, replaced=crowded)
        return written

    def replace(self, change: Change, name: str, rows: DataFrame, keys: list[str], buckets: list[int]) -> DataFrame:
        """Give the listed buckets of a keyed table these rows, all of which belong there; returns them as written."""
        return self._write(change, name, rows, self.bucket(*keys), replaced=list(map(str, buckets)))

    def replace_groups(self, change: Change, name: str, rows: DataFrame, by: Column, groups: list[str]) -> DataFrame:
        """Like ``replace`` where the buckets are the values of ``by``: the listed ones lose their old rows."""
        return self._write(change, name, rows, by, replaced=groups)

    def _write(self, change: Change, name: str, rows: DataFrame, bucket: Column, replaced: Sequence[str] = (),
               spread: bool = True) -> DataFrame:
        """Write a part; ``spread`` brings the rows of a bucket together first, for which they are shuffled."""
        part = uuid.uuid4().hex
        self._made.add(part)
        folder = f"{self.root}/{name}/{PART}={part}"
        placed = rows.withColumn(BUCKET, bucket)
        if spread:
            placed = placed.hint("rebalance", BUCKET)
        placed.write.partitionBy(BUCKET).parquet(folder)
        written = [status.getPath().getName().split("=", 1)[1]
                   for status in self._files.globStatus(self._path(f"{folder}/{BUCKET}=*")) or []]
        gone = set(replaced)
        parts = {b: p for b, p in change.parts.get(name, {}).items() if b not in gone}
        change.parts[name] = parts | {b: [*parts.get(b, []), part] for b in written}
        change.schemas[name] = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        return self.read(name, Change(0, change.schemas, {name: {b: [part] for b in written}}))

    def publish(self, change: Change) -> int:
        """Make the change the latest version; fails if another run has published since it began."""
        content = json.dumps({"schemas": change.schemas, "parts": change.parts, "label": change.label})
        draft = self._path(f"{self.root}/{VERSIONS}/.{uuid.uuid4().hex}")
        target = self._path(f"{self.root}/{VERSIONS}/{change.number:012d}.json")
        out = self._files.create(draft)
        out.write(bytearray(content.encode()))
        out.close()
        if self._files.exists(target) or not self._files.rename(draft, target):
            self._files.delete(draft, False)
            raise RuntimeError(f"version {change.number} of {self.root} has been published by another run")
        self._made.add(target.getName())
        return change.number

    def drop_version(self, number: int, name: str, files: set[tuple[str, str]]) -> None:
        """Delete a version and those (bucket, part) files of table ``name`` that no later one has.

        Only what this object has written is deleted; everything else stays.
        """
        version = f"{number:012d}.json"
        if version not in self._made:
            return
        self._files.delete(self._path(f"{self.root}/{VERSIONS}/{version}"), False)
        for bucket, part in files:
            if part in self._made:
                self._files.delete(self._path(f"{self.root}/{name}/{PART}={part}/{BUCKET}={bucket}"), True)
