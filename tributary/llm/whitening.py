"""Whitening of embeddings: uncorrelated components of variance one, leading directions first.

Entries are put on a grid of whole numbers, so counts, sums and each vector's
distance from the mean are exact. Tasks multiply centred vectors and add up
their products; only one matrix of dimension by dimension reaches the driver,
where its leading eigenvectors are found. They are broadcast, and tasks project
every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.eigen import leading_eigenvectors
from tributary.llm.shared import ship_package

#: Steps of the grid per unit, where its zero lies, and how far from there an entry can be.
STEPS = 64
ZERO = 1_000_000
REACH = 1 << 25


@dataclass(frozen=True)
class Whitening:
    """What the projection needs: ``n`` fitted vectors with sums ``n * middle + rest`` per dimension.

    ``projection`` has a column per component, already divided by the root of
    its eigenvalue; ``explained`` is each component's share of the variance.
    """

    n: int
    middle: np.ndarray
    rest: np.ndarray
    projection: np.ndarray
    explained: np.ndarray

    def centre(self, steps: np.ndarray) -> np.ndarray:
        """Vectors without their mean; taking its whole part off first leaves no rounding error."""
        return (steps - self.middle) - self.rest / self.n


def usable_vectors(rows: DataFrame, vector: str = "embedding") -> tuple[DataFrame, int]:
    """Rows whose vector has finite entries only, and the vectors' length.

    Of several lengths the most frequent one counts, then the greatest; rows of other lengths are left out.
    """
    entries = F.col(f"`{vector}`")
    finite = rows.where(F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))))
    common = finite.groupBy(F.size(entries).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = common["width"] if common else 0
    return finite.where(F.size(entries) == width), width


def grid_steps(column: pa.Array, width: int) -> np.ndarray:
    """A batch's vectors as rows of whole grid steps from ``ZERO``."""
    entries = np.asarray(column.flatten(), float).reshape(len(column), width)
    return np.clip(np.floor(STEPS * entries), -REACH, REACH).astype(np.int64)


def _sums(rows: DataFrame, vector: str, width: int, kind: str, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Element-wise sum over all vectors of the arrays that ``of`` makes of a batch's grid steps."""
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(grid_steps(batch.column(0), width)) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"at": np.arange(total.size, dtype=np.int32), "part": total.ravel()})

    parts = rows.select(F.col(f"`{vector}`")).mapInArrow(run, f"at int, part {kind}")
    return np.array([r["total"] for r in parts.groupBy("at").agg(F.sum("part").alias("total")).orderBy("at").collect()])


def fit_whitening(rows: DataFrame, width: int, vector: str = "embedding", components: int = 32) -> Whitening:
    """Fit on all ``rows``, which hold vectors of length ``width`` with finite entries.

    Directions in which the vectors do not vary cannot be scaled to variance
    one, so there may be fewer than ``components``.
    """
    n = rows.count()
    if not n or not width:
        return Whitening(n, np.zeros(width, np.int64), np.zeros(width, np.int64), np.zeros((width, 0)), np.zeros(0))
    sums = _sums(rows, vector, width, "bigint", lambda steps: steps.sum(0))
    middle = np.floor_divide(2 * sums + n, 2 * n)
    mean = Whitening(n, middle, sums - n * middle, np.zeros((width, 0)), np.zeros(0))
    covariance = centred_covariance(rows, width, mean, vector)
    values, vectors = leading_eigenvectors(covariance, components)
    varied = values > 1e-12 * max(values[0], 0.0)
    values, vectors = values[varied], vectors[:, varied]
    return Whitening(n, middle, mean.rest, vectors / np.sqrt(values), values / np.trace(covariance))


def centred_covariance(rows: DataFrame, width: int, fitted: Whitening, vector: str = "embedding",
                       projected: bool = False) -> np.ndarray:
    """Covariance of the vectors, or of their whitened components, with the number of rows as divisor."""

    def products(steps: np.ndarray) -> np.ndarray:
        z = fitted.centre(steps)
        z = z @ fitted.projection if projected else z
        return z.T @ z

    size = fitted.projection.shape[1] if projected else width
    return _sums(rows, vector, width, "double", products).reshape(size, size) / fitted.n


def whiten(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = 32) -> DataFrame:
    """A row per vector and component: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    An entry c counts as the whole number floor(64 c) + 1,000,000, where
    entries beyond half a million count as that. Components are numbered from
    1 by falling variance. ``deviation`` is the exact sum of (n x - sum)^2 over
    all dimensions, as decimal; ``identity_error`` is the largest difference
    between the whitened components' covariance and the identity.

    Rows whose vector is null or holds a null, NaN or infinite entry are left
    out; so are those of another length than most. Repeated rows count and
    return each. A table without variation (empty, or with all vectors equal)
    gives no rows.
    """
    found, width = usable_vectors(rows, vector)
    fitted = fit_whitening(found, width, vector, components)
    size = fitted.projection.shape[1]
    error = np.abs(centred_covariance(found, width, fitted, vector, projected=True) - np.eye(size)).max() if size else 0.0
    shared = rows.sparkSession.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            steps = grid_steps(batch.column("vector"), width)
            apart = steps - model.middle
            made = model.centre(steps) @ model.projection
            ends = pa.array(np.arange(len(steps) + 1, dtype=np.int32) * size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array((apart * apart).sum(1)), pa.array(apart @ model.rest),
                 pa.ListArray.from_arrays(ends, pa.array(made.ravel()))], ["row", "squares", "leaning", "whitened"])

    packed = found.select(F.struct(F.col(f"`{vec_id}`").alias("vec_id")).alias("row"), F.col(f"`{vector}`").alias("vector"))
    id_type = packed.schema["row"].dataType.simpleString()
    made = packed.mapInArrow(run, f"row {id_type}, squares bigint, leaning bigint, whitened array<double>")
    # With x = middle + y, the sum of (n y - rest)^2, multiplied out so that each factor is exact.
    whole = lambda number: F.lit(str(number)).cast("decimal(38,0)")
    n, offset = fitted.n, sum(int(r) ** 2 for r in fitted.rest)
    deviation = (F.col("squares") * whole(n * n) - F.col("leaning") * whole(2 * n) + whole(offset)).cast("decimal(38,0)")
    shares = F.lit([float(share) for share in fitted.explained]).cast("array<double>")
    measured = made.select("row.vec_id", deviation.alias("deviation"), "whitened")
    return measured.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"))
