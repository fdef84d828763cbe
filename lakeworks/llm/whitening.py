"""Whiten embeddings: project them on their principal components, each scaled to variance one.

Every task keeps the eigendecomposition of the rows it has seen and updates it row by row. The
tasks' spectra are combined pairwise in rounds. A last pass over all rows projects their
covariance on the basis found and diagonalises it there, which removes the rounding errors
that many small updates leave.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.shared import saved
from lakeworks.llm.spectrum import Spectrum
from lakeworks.llm.vector_search import is_finite, scaled
from lakeworks.session import load_table

SCALE, SHIFT = 64, 1_000_000
# Rows that one task adds to its spectrum, and spectra that one task combines.
TASK_ROWS, FAN_IN = 2048, 8
# Components whose share of the largest variance is smaller have none but rounding errors.
NO_VARIANCE = 1e-13
SPECTRUM = "part long, count long, mean array<double>, values array<double>, vectors array<double>"
OUTPUT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


@dataclass(frozen=True)
class Centre:
    """The exact mean of the fitted rows: their number and their sum per dimension."""

    count: int
    sums: tuple[int, ...]

    def offsets(self, rows: np.ndarray) -> np.ndarray:
        """``count * row - sums`` for every row, in whole numbers without overflow."""
        largest = int(max(abs(int(rows.max(initial=0))), abs(int(rows.min(initial=0)))))
        kind = np.int64 if self.count * largest + max(map(abs, self.sums), default=0) < 2**62 else object
        return rows.astype(kind) * self.count - np.array(self.sums, dtype=kind)

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Every row less the mean."""
        return self.offsets(rows).astype(float) / self.count

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """The exact squared length of each row's offsets, or None beyond 64 bits."""
        offsets = self.offsets(rows)
        if float(np.abs(offsets).max(initial=0)) ** 2 * offsets.shape[1] >= 2.0**62:
            offsets = offsets.astype(object)
        return [int(d) if d < 2**63 else None for d in (offsets * offsets).sum(axis=1)]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _spectrum_row(part: int, found: Spectrum) -> pd.DataFrame:
    return pd.DataFrame({"part": [part], "count": [found.count], "mean": [found.mean],
                         "values": [found.values], "vectors": [found.vectors.ravel()]})


def _from_row(row) -> Spectrum:
    found = Spectrum(len(row.mean))
    found.count, found.mean, found.values = row.count, np.array(row.mean), np.array(row.values)
    found.vectors = np.array(row.vectors).reshape(len(row.mean), -1)
    return found


def spectrum_of(rows: DataFrame, length: int, tasks: int) -> Spectrum:
    """The spectrum of all ``vector`` arrays, updated row by row in ``tasks`` tasks and then combined."""

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, part = Spectrum(length), 0
        for batch in batches:
            part = batch.column("part")[0].as_py() if len(batch) else part
            for row in _matrix(batch.column("vector")).astype(float):
                found.add(row)
        if found.count:
            yield pa.RecordBatch.from_pandas(_spectrum_row(part, found), preserve_index=False)

    def combine(group: pd.DataFrame) -> pd.DataFrame:
        first, *others = [_from_row(row) for row in group.sort_values("part").itertuples(index=False, name="Part")]
        for other in others:
            first.merge(other)
        return _spectrum_row(int(group["part"].min()) // FAN_IN, first)

    spectra = (rows.repartition(tasks).select("vector", F.spark_partition_id().cast("long").alias("part"))
               .mapInArrow(update, SPECTRUM))
    while tasks > 1:
        spectra = spectra.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(combine, SPECTRUM)
        tasks = -(-tasks // FAN_IN)
    return _from_row(spectra.first())


def second_moments(rows: DataFrame, centre: Centre, basis: np.ndarray) -> np.ndarray:
    """The covariance of the centred rows' projections on the columns of ``basis``."""
    size = basis.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            projected = centre.centred(_matrix(batch.column("vector"))) @ basis
            total += projected.T @ projected
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["at", "product"])

    found = np.zeros(size * size)
    for row in rows.select("vector").mapInArrow(products, "at long, product double").groupBy("at").agg(
            F.sum("product").alias("product")).collect():  # as many rows as the matrix has entries
        found[row["at"]] = row["product"]
    return found.reshape(size, size) / centre.count


def whiten(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """Each embedding's whitened coordinates on the ``components`` directions of largest variance.

    Entries count as floor(64 * x) + 1000000. Rows whose vector is null or holds null or non-finite
    entries are left out, and so are vectors of another length than most. Mean and covariance
    are those of the distinct vectors, so copies do not pull them. Returns one row per embedding
    and component: vec_id, component, n (distinct vectors), deviation (exact squared distance from
    the mean, times n squared; null beyond 64 bits), whitened (null for a component without variance),
    explained (the component's share of all variance) and identity_error (how far the covariance
    of the whitened vectors is from the identity).
    """
    spark = embeddings.sparkSession
    rows = embeddings.where(is_finite(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(scaled(F.col("embedding"), SCALE), lambda x: x + SHIFT).alias("vector"))
    lengths = rows.groupBy(F.size("vector").alias("length")).count()
    most = lengths.where("length > 0").orderBy(F.desc("count"), F.desc("length")).first()
    if most is None:
        return spark.createDataFrame([], OUTPUT)
    length = most["length"]
    rows = rows.where(F.size("vector") == length)
    fitted = saved(rows.select("vector").distinct())
    sums = fitted.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(
        F.sum(F.col("x").cast("decimal(20,0)")).alias("sum"), F.count("x").alias("count")).orderBy("at").collect()
    centre = Centre(sums[0]["count"], tuple(int(r["sum"]) for r in sums))

    basis = spectrum_of(fitted, length, -(-centre.count // TASK_ROWS)).vectors
    variances, turn = np.linalg.eigh(second_moments(fitted, centre, basis))
    variances, basis = np.maximum(variances[::-1], 0.0), (basis @ turn)[:, ::-1]
    kept = min(components, length)
    varied = int((variances[:kept] > NO_VARIANCE * variances[0]).sum())
    axes = basis[:, :varied] / np.sqrt(variances[:varied])
    error = float(np.abs(second_moments(fitted, centre, axes) - np.eye(varied)).max()) if varied else None
    shares = [float(v / variances.sum()) if variances.sum() else None for v in variances[:kept]]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"))
            values = np.full((len(vectors), kept), np.nan)
            values[:, :varied] = centre.centred(vectors) @ axes
            each = np.repeat(np.arange(len(vectors)), kept)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(vectors))),
                pa.array(np.full(len(each), centre.count)),
                pa.array(centre.deviations(vectors), pa.int64()).take(pa.array(each)),
                pa.array(values.ravel(), from_pandas=True),
                pa.array(shares * len(vectors), pa.float64()),
                pa.array([error] * len(each), pa.float64())],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, OUTPUT)


def whitened_embeddings_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings on their sixteen strongest components."""
    return whiten(load_table(spark, sf_dir, "embeddings"))
