"""A table kept up to date by key from a streaming query's ``foreachBatch``.

Rows are spread over buckets by a hash of the key, or by a column. An upsert reads only the buckets
its rows fall into, replaces the rows with the same key (NULL keys compare equal), writes those
buckets anew and then makes them current in one step. A run that stops half-way leaves the table
as it was, so the repeated micro-batch finds all earlier rows. As rows carry their full current
values, a batch that comes twice changes nothing.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.sources.versioned import VersionedTables

ROWS = "rows"
# Earlier versions that stay for queries still reading them.
KEPT_VERSIONS = 20


class KeyedTable:
    """``partition_by`` names a key column to divide the rows by instead of a hash (e.g. a day),
    so reading the rows of a few keys leaves out all others."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = 16,
                 partition_by: str | None = None):
        self.tables, self.keys, self.partition_by = VersionedTables(spark, path, buckets), list(keys), partition_by
        self._published: deque[tuple[int, set]] = deque()  # by this object: versions and the files they made needless

    def _bucket(self) -> Column:
        return F.col(self.partition_by) if self.partition_by else self.tables.bucket(*self.keys)

    def read_partitions(self, values: list) -> DataFrame:
        """The rows stored in the given buckets (their numbers or values of ``partition_by``)."""
        return self.tables.read(ROWS, buckets=values)

    def read(self) -> DataFrame | None:
        """All rows; None if there was never an upsert."""
        return self.tables.read(ROWS)

    def upsert(self, changed: DataFrame) -> None:
        """Replace or add the rows with these keys."""
        touched = [str(row[0]) for row in changed.select(self._bucket()).distinct().collect()]
        if not touched:
            return
        change = self.tables.begin()
        current = self.tables.read(ROWS, change, touched)
        if current is not None:
            keys = changed.select(*[F.col(k).alias(f"_k_{k}") for k in self.keys])
            same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in self.keys])
            changed = current.join(keys, same, "left_anti").unionByName(changed.select(*current.columns))
        before = {(bucket, part) for bucket in touched for part in change.parts.get(ROWS, {}).get(bucket, [])}
        self.tables.replace_groups(change, ROWS, changed, self._bucket(), touched)
        self._published.append((self.tables.publish(change), before))
        self._drop_oldest()

    def _drop_oldest(self) -> None:
        """Delete the oldest version that this object has published, with the files that only it needs."""
        if len(self._published) > KEPT_VERSIONS:
            number, _ = self._published.popleft()
            self.tables.drop_version(number, ROWS, self._published[0][1])
