"""Whitening of vectors by an incremental eigendecomposition.

Every task keeps the spectrum of the vectors it has read, as eigenvalues and
eigenvectors of their centred sum of outer products, and updates it by one outer
product at a time. The spectra of tasks are combined in the same way, in a tree.
As rounding adds up over many updates, a last pass projects all vectors on the
eigenvectors found and solves the small, almost diagonal problem that is left
(Rayleigh-Ritz), which gives the components to double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urnaflow.llm.eigen_updates import add_outer_product
from urnaflow.llm.staging import cut

#: Vectors that a task reduces to a triangle with the same sum of outer products before it updates its spectrum.
BLOCK_VECTORS = 4096

#: Results of tasks that one task combines.
FAN_IN = 8

#: A component whose variance is below this part of the largest has none but rounding.
LEAST_VARIANCE = 1e-12


class Spectrum:
    """Number, exact sums and centred sum of outer products of vectors of whole numbers."""

    def __init__(self, n: int, sums: list[int], values: np.ndarray, vectors: np.ndarray):
        self.n, self.sums, self.values, self.vectors = n, sums, values, vectors

    @classmethod
    def of(cls, block: np.ndarray) -> Spectrum:
        """The spectrum of the rows of `block`."""
        size = block.shape[1]
        found = cls(len(block), [int(x) for x in block.sum(axis=0)], np.zeros(size), np.eye(size))
        found._add(np.linalg.qr(Centre(found.n, found.sums).centred(block), mode="r"))
        return found

    def _add(self, rows: np.ndarray) -> None:
        for row in rows:
            self.values, self.vectors = add_outer_product(self.values, self.vectors, row)

    def combine(self, other: Spectrum) -> None:
        """Take in the vectors of `other`: one update for each of its components and one for the distance of the means."""
        n = self.n + other.n
        apart = np.array([(a * other.n - b * self.n) / (self.n * other.n) for a, b in zip(self.sums, other.sums, strict=True)])
        self._add(np.sqrt(np.maximum(other.values, 0))[:, None] * other.vectors.T)
        self._add(apart[None, :] * np.sqrt(self.n * other.n / n))
        self.n, self.sums = n, [a + b for a, b in zip(self.sums, other.sums, strict=True)]


class Centre:
    """The mean of vectors of whole numbers, as whole part and rest."""

    def __init__(self, n: int, sums: list[int]):
        self.n = n
        self.whole, self.rest = (np.array(x, np.int64) for x in zip(*(divmod(s, n) for s in sums), strict=True))

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.whole) - self.rest / self.n

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """For each vector x the sum of (n * x - sum)^2, exactly."""
        apart = vectors - self.whole
        most = self.n * (int(np.abs(apart).max(initial=0)) + 1)
        if most * most * vectors.shape[1] < 2**63:
            return pa.array(((self.n * apart - self.rest) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
        exact = ((self.n * apart.astype(object) - self.rest.astype(object)) ** 2).sum(axis=1)
        return pa.array([int(x) for x in exact], pa.decimal128(38, 0))


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_VECTORS):
            yield _vectors(batch.column("vector").slice(at, BLOCK_VECTORS), size)


def in_a_tree(parts: DataFrame, combine: Callable) -> DataFrame:
    """One row from the rows of `parts`: `combine` makes one row of those of a task, some at a time, until one is left."""
    parts, schema = cut(parts), parts.schema
    count = parts.count()
    while count > 1:
        parts = cut(parts.repartition(-(-count // FAN_IN)).mapInArrow(combine, schema))
        count = parts.count()
    return parts


def spectrum_of(vectors: DataFrame, size: int) -> Spectrum | None:
    """The spectrum of the column `vector`, arrays of `size` whole numbers; None without rows."""
    names = ["n", "sums", "eigenvalues", "eigenvectors"]

    def row(found: Spectrum | None) -> Iterator[pa.RecordBatch]:
        if found:
            columns = [[found.n], [found.sums], [found.values], [found.vectors.ravel()]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names)

    def read(n, sums, values, vectors) -> Spectrum:
        return Spectrum(n, sums, np.array(values), np.array(vectors).reshape(size, size))

    def total(spectra: Iterator[Spectrum]) -> Iterator[pa.RecordBatch]:
        found = next(spectra, None)
        for other in spectra:
            found.combine(other)
        yield from row(found)

    def of_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from total(Spectrum.of(block) for block in _blocks(batches, size))

    def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from total(read(*(x[name] for name in names)) for batch in batches for x in batch.to_pylist())

    schema = "n long, sums array<long>, eigenvalues array<double>, eigenvectors array<double>"
    found = in_a_tree(vectors.select("vector").mapInArrow(of_vectors, schema), combined).first()
    return found and read(*found)


def projected_products(vectors: DataFrame, centre: Centre, basis: np.ndarray) -> np.ndarray:
    """The mean of the outer products of all centred vectors, projected on the columns of `basis`."""
    size, width = basis.shape

    def row(total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["products"])

    def of_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for block in _blocks(batches, size):
            inside = centre.centred(block) @ basis
            total += inside.T @ inside
        yield row(total)

    def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [_vectors(batch.column(0), width * width).sum(axis=0) for batch in batches]
        if found:
            yield row(np.sum(found, axis=0))

    total = in_a_tree(vectors.select("vector").mapInArrow(of_vectors, "products array<double>"), combined).first()
    return np.array(total.products).reshape(width, width) / centre.n


def whiten(vectors: DataFrame, components: int = 32, id_col: str = "id", vector_col: str = "vector") -> DataFrame:
    """Project vectors of whole numbers on their principal components, scaled to unit variance.

    Returns a row for each vector and component, the largest variance first:
    `id_col`, `component` (from 1), `n` (vectors in all), `deviation` (the sum of
    (n * x - sum of all x)^2 over the dimensions, exact), `whitened`, `explained`
    (the component's share of the variance) and `identity_error` (how far the
    covariance of all `whitened` is from the identity, at most).

    Null vectors, and those that aren't of the most frequent length (the longer of
    two), take no part. Dimensions without variance give no component, so a single
    vector, or equal ones, give no rows. Repeated rows count each time.
    """
    rows = vectors.select(vectors[id_col].alias("id"), vectors[vector_col].cast("array<long>").alias("vector"))
    rows = rows.where("vector is not null and not exists(vector, x -> x is null)")
    schema = f"id {rows.schema['id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    longest = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = longest.size if longest else 0
    rows = rows.where(F.size("vector") == size)
    spectrum = spectrum_of(rows, size) if size else None
    if not spectrum:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)

    centre, basis = Centre(spectrum.n, spectrum.sums), np.linalg.qr(spectrum.vectors)[0]
    variances, turned = np.linalg.eigh(projected_products(rows, centre, basis))
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > LEAST_VARIANCE * variances.max()]
    axes = basis @ turned[:, order]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(order))])
    scaled, explained = axes / np.sqrt(variances[order]), variances[order] / variances.sum()
    error = float(np.abs(projected_products(rows, centre, scaled) - np.eye(len(order))).max(initial=0)) if len(order) else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(order)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(at, BLOCK_VECTORS)
                block = _vectors(part.column(1), size)
                each = pa.array(np.repeat(np.arange(len(block)), width))
                columns = [
                    part.column(0).take(each), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(block))),
                    pa.array(np.full(len(each), centre.n)), centre.deviations(block).take(each), pa.array((centre.centred(block) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(block))), pa.array(np.full(len(each), error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings in 64ths, projected on their first 32 principal components."""
    embeddings = spark.read.parquet(f"{tables}/embeddings.parquet")
    entries = F.col("embedding").cast("array<double>")
    usable = F.forall(entries, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(entries, lambda x: F.floor(64 * x).cast("long") + 1_000_000)
    found = whiten(embeddings.where(usable).select("vec_id", whole.alias("vector")), id_col="vec_id")
    return found.withColumn("deviation", F.col("deviation").cast("long"))
