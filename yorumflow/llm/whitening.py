"""Whitens embedding vectors: principal components scaled to unit variance, from exact arithmetic.

Entries are put on a grid of 1/64, so that a table of ``n`` vectors has an integer scatter matrix
``n * sum(x x') - (sum x)(sum x)'``.  Its eigenvalues are ``n * n`` times those of the covariance.

1. Tasks sum products exactly; only the sums leave them.
2. The scatter's characteristic polynomial is computed modulo many primes, each in its own task:
   a reduction to Hessenberg form, then the usual recurrence.  The Chinese remainder theorem joins
   the remainders to the exact integer coefficients.
3. All roots are real.  The number of roots above a point is then exactly the number of sign changes in
   the polynomial shifted to that point, and halving intervals isolates the largest roots.
4. Inverse iteration on the scatter less a root finds the null space, in decimal numbers with
   enough digits for roots that lie close together.

Vectors count if they are not null, have as many entries as most vectors of the table, and every entry is a
finite number below 2**40 in size.  The others are left out.  Equal rows count as often as they occur.
Components without variance cannot be scaled and are left out, so a table with no vectors, or with
equal ones only, gives no rows.
"""

from __future__ import annotations

import decimal
import random
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yorumflow.session import materialize

#: Steps of the grid in one unit.
GRID = 64
#: Components returned at most.
COMPONENTS = 32
#: Binary places of a root behind the point.
PLACES = 96

_LARGEST = 2.0**40


def on_grid(vectors: DataFrame) -> DataFrame:
    """The vectors that count: vec_id, and grid steps as whole numbers of type long."""
    entries = F.col("embedding")
    sound = entries.isNotNull() & F.forall(entries, lambda e: F.coalesce(F.abs(e.cast("double")) < _LARGEST, F.lit(False)))
    rows = vectors.where(sound).select("vec_id", F.transform(entries, lambda e: F.floor(e.cast("double") * GRID).cast("long")).alias("steps"))
    widths = rows.groupBy(F.size("steps").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).limit(1).collect()
    return rows.where(F.size("steps") == (widths[0].width if widths else 0))


def _matrix(batch: pa.RecordBatch, column: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` as Python integers, by products of 20-bit parts that floating point holds exactly."""
    total = np.zeros((rows.shape[1], rows.shape[1]), dtype=object)
    for start in range(0, len(rows), 4096):
        rest, parts = rows[start:start + 4096], []
        while rest.any():
            low = ((rest + (1 << 19)) & ((1 << 20) - 1)) - (1 << 19)
            parts.append(low.astype(float))
            rest = (rest - low) >> 20
        for i, a in enumerate(parts):
            for j, b in enumerate(parts):
                total += (a.T @ b).astype(np.int64).astype(object) << (20 * (i + j))
    return total


def _summed(rows: DataFrame, parts: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[tuple[int, int], object]:
    """Sums a matrix that ``parts`` makes from each batch of vectors; its size depends on the width only."""
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = parts(_matrix(batch, 0))
                total = own if total is None else total + own
        if total is not None:
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array([str(v) for v in total.ravel().tolist()])], names=["i", "j", "value"])

    sums = rows.mapInArrow(per_task, "i long, j long, value string").groupBy("i", "j").agg(F.sum(F.col("value").cast(kind)).alias("value"))
    return {(r.i, r.j): r.value for r in sums.collect()}


def sums_and_scatter(steps: DataFrame) -> tuple[int, list[int], list[list[int]]]:
    """The number of vectors, the sum of each dimension, and the scatter matrix."""
    def with_ones(rows: np.ndarray) -> np.ndarray:
        return exact_products(np.hstack([rows, np.ones((len(rows), 1), dtype=np.int64)]))

    found = _summed(steps.select("steps"), with_ones, "decimal(38,0)")
    if not found:
        return 0, [], []
    width = max(i for i, _ in found)
    n, sums = int(found[width, width]), [int(found[i, width]) for i in range(width)]
    return n, sums, [[n * int(found[i, j]) - sums[i] * sums[j] for j in range(width)] for i in range(width)]


def primes_below(limit: int) -> Iterator[int]:
    """Primes in falling order; the test is exact for numbers below three billion."""
    def is_prime(number: int) -> bool:
        twos = (number - 1) & (1 - number)  # the largest power of two in number - 1
        return all(
            (power := pow(base, (number - 1) // twos, number)) in (1, number - 1)
            or any((power := power * power % number) == number - 1 for _ in range(twos.bit_length() - 2))
            for base in (2, 3, 5, 7))

    return (n for n in range(limit - 1 - limit % 2, 10, -2) if is_prime(n))


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of ``det(x - matrix)`` modulo a prime below 2**31, the constant first."""
    h, width = matrix.copy(), len(matrix)
    for k in range(1, width - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        if below[0]:
            row = k + below[0]
            h[[k, row]] = h[[row, k]]
            h[:, [k, row]] = h[:, [row, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k] % prime) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % prime).sum(axis=1)) % prime
    polynomials = np.zeros((width + 1, width + 1), dtype=np.int64)
    polynomials[0, 0] = 1
    for k in range(width):
        own = np.roll(polynomials[k], 1) - h[k, k] * polynomials[k] % prime
        chain = 1
        for i in range(k - 1, -1, -1):
            chain = chain * int(h[i + 1, i]) % prime
            own -= int(h[i, k]) * chain % prime * polynomials[i] % prime
        polynomials[k + 1] = own % prime
    return polynomials[width]


def characteristic_polynomial(spark: SparkSession, scatter: list[list[int]]) -> list[int]:
    """The exact coefficients of a scatter matrix's characteristic polynomial, the constant first."""
    width, trace = len(scatter), sum(scatter[i][i] for i in range(len(scatter)))
    # No eigenvalue is negative, so the coefficients' sizes add up to at most (1 + trace / width) ** width.
    bits = width * (trace // width + 2).bit_length() + 2
    primes, product = [], 1
    for prime in primes_below(1 << 31):
        primes.append(prime)
        product *= prime
        if product.bit_length() > bits:
            break
    values = spark.sparkContext.broadcast(scatter)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_pylist()
            found = [polynomial_modulo(np.array([[v % p for v in row] for row in values.value], dtype=np.int64), p).tolist() for p in own]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["prime", "remainders"])

    tasks = min(len(primes), 4 * spark.sparkContext.defaultParallelism)
    remainders = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks).mapInArrow(reduce, "prime long, remainders array<long>")
    total = [0] * (width + 1)
    for prime, own in remainders.collect():  # a row per prime
        others = product // prime
        unit = others * pow(others, -1, prime)
        total = [(t + r * unit) % product for t, r in zip(total, own, strict=True)]
    return [t - product if t > product // 2 else t for t in total]


def largest_roots(coefficients: list[int], count: int, places: int = PLACES) -> list[int]:
    """The largest positive roots of a polynomial with real roots only, repeated ones too, times ``2 ** places``."""
    degree = len(coefficients) - 1
    scaled = [c << places * (degree - i) for i, c in enumerate(coefficients)]

    def above(point: int) -> int:
        shifted = scaled[::-1]
        for end in range(degree, 0, -1):
            for i in range(1, end + 1):
                shifted[i] += point * shifted[i - 1]
        signs = [c > 0 for c in shifted if c]
        return sum(a != b for a, b in zip(signs, signs[1:], strict=False))

    def positive(point: int) -> int:
        value = 0
        for c in reversed(scaled):
            value = value * point + c
        return (value > 0) - (value < 0)

    def between(low: int, over_low: int, high: int, over_high: int) -> list[int]:
        """The roots in (low, high], largest first, as far as they are among the first ``count``."""
        if over_low == over_high or over_high >= count:
            return []
        if high - low == 1:
            return [high] * (over_low - over_high)
        if over_low - over_high == 1:
            side = positive(high)
            if not side:
                return [high]
            while high - low > 1:
                middle = (low + high) // 2
                if positive(middle) == -side:
                    low = middle
                else:
                    high = middle
            return [high]
        middle = (low + high) // 2
        over_middle = above(middle)
        return between(middle, over_middle, high, over_high) + between(low, over_low, middle, over_middle)

    bound = max(1, -coefficients[-2]) << places  # no eigenvalue exceeds the trace
    return between(0, above(0), bound, 0)[:count]


def null_vectors(scatter: list[list[int]], roots: list[int], places: int = PLACES) -> np.ndarray:
    """A unit eigenvector for each root, as rows; those of equal roots are at right angles."""
    width, rng = len(scatter), random.Random(0)
    with decimal.localcontext() as context:
        context.prec = 60 + len(str(max(map(max, scatter))))
        context.Emin, context.Emax = decimal.MIN_EMIN, decimal.MAX_EMAX
        matrix = np.array([[Decimal(v) for v in row] for row in scatter], dtype=object)
        unit, found = Decimal(2) ** places, []
        tiny = max(map(max, scatter)) * Decimal(10) ** (5 - context.prec)
        for root in roots:
            upper = matrix - np.diag([Decimal(root) / unit] * width)
            order, factors = [], []
            for k in range(width):
                pivot = k + int(np.argmax(np.abs(upper[k:, k])))
                upper[[k, pivot]] = upper[[pivot, k]]
                if abs(upper[k, k]) < tiny:
                    upper[k, k] = tiny
                own = upper[k + 1:, k] / upper[k, k]
                upper[k + 1:, k:] = upper[k + 1:, k:] - own[:, None] * upper[k, k:]
                order.append(pivot)
                factors.append(own)
            alike = [v for r, v in found if abs(r - root) <= 2]
            vector = np.array([Decimal(rng.randint(-10**6, 10**6)) for _ in range(width)], dtype=object)
            for _ in range(4):
                for k in range(width):
                    vector[[k, order[k]]] = vector[[order[k], k]]
                    vector[k + 1:] = vector[k + 1:] - factors[k] * vector[k]
                for k in range(width - 1, -1, -1):
                    vector[k] = (vector[k] - (upper[k, k + 1:] * vector[k + 1:]).sum()) / upper[k, k]
                for _ in range(2):
                    vector = vector / (vector * vector).sum().sqrt()
                    for other in alike:
                        vector = vector - other * (vector * other).sum()
                vector = vector / (vector * vector).sum().sqrt()
            vector = vector * (1 if vector[int(np.argmax(np.abs(vector)))] > 0 else -1)
            found.append((root, vector))
    return np.array([[float(v) for v in vector] for _, vector in found]).reshape(len(found), width)


@dataclass
class Whitening:
    """What turns grid steps into whitened values."""

    n: int
    sums: np.ndarray         # of each dimension's steps
    components: np.ndarray   # unit vectors as rows, by falling variance
    variances: np.ndarray    # of the steps along each component
    explained: list[float]   # each component's share of all variance


def fit(steps: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The principal components of all vectors in ``steps`` (see :func:`on_grid`)."""
    n, sums, scatter = sums_and_scatter(steps)
    trace = sum(scatter[i][i] for i in range(len(scatter)))
    roots = largest_roots(characteristic_polynomial(steps.sparkSession, scatter), components) if trace else []
    scale = trace << PLACES
    return Whitening(n, np.array(sums, dtype=object), null_vectors(scatter, roots) if roots else np.empty((0, len(sums))),
                     np.array([r / (n * n << PLACES) for r in roots]), [r / scale for r in roots])


def whiten(steps: DataFrame, model: Whitening) -> DataFrame:
    """Per vector: vec_id, its squared distance from the mean times ``n * n``, and its whitened values."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch, 1)
            largest = int(np.abs(rows).max()) * model.n + int(np.abs(model.sums).max())
            fits = largest * largest * rows.shape[1] < 1 << 63
            off = rows.astype(np.int64 if fits else object) * model.n - model.sums.astype(np.int64 if fits else object)
            values = (off / model.n).astype(float) @ model.components.T / np.sqrt(model.variances)
            squares = [str(v) for v in (off * off).sum(axis=1).tolist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(squares, pa.string()), pa.array(values.tolist(), pa.list_(pa.float64()))],
                                             names=["vec_id", "deviation", "whitened"])

    if not len(model.variances):
        steps = steps.limit(0)
    return steps.select(F.col("vec_id").cast("long"), "steps").mapInArrow(project, "vec_id long, deviation string, whitened array<double>") \
        .withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def identity_error(whitened: DataFrame, n: int) -> float:
    """The largest difference between the covariance of the whitened values and the identity matrix."""
    if not n:
        return 0.0
    sums = _summed(whitened.select("whitened"), lambda rows: rows.sum(axis=0, keepdims=True), "double")
    mean = np.array([sums[0, i] / n for i in range(len(sums))])
    products = _summed(whitened.select("whitened"), lambda rows: (rows - mean).T @ (rows - mean), "double")
    return max((abs(value / n - (i == j)) for (i, j), value in products.items()), default=0.0)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding of a folder along each principal component, with the fit's figures on each row."""
    steps = on_grid(spark.read.parquet(f"{folder}/embeddings.parquet"))
    model = fit(steps)
    rows = materialize(whiten(steps, model))
    error = identity_error(rows, model.n if len(model.variances) else 0)
    shares = F.array(*map(F.lit, model.explained)) if model.explained else F.array().cast("array<double>")
    return rows.select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
