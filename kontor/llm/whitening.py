"""Whitening vectors of whole numbers along the exact principal components of a table.

Spark adds up the products of all pairs of dimensions over the distinct vectors, as whole
numbers. From then on everything is as large as the number of dimensions, whatever the
number of rows:

1. ``n`` squared times the covariance is a matrix of whole numbers, the scatter. Its
   characteristic polynomial is computed modulo many primes, by reduction to
   Hessenberg form, and put together by the Chinese remainder theorem. Tasks share the primes.
2. All its roots are real, so by Descartes' rule the sign changes of the polynomial, moved by
   ``t``, count the roots above ``t``. Halving intervals isolates each root to ``ROOT_BITS``
   binary digits, equal ones included.
3. The component of a root spans the null space of the scatter less the root. Inverse
   iteration in ``DIGITS`` decimal digits finds it. Tasks share the roots.

Null vectors take no part, and where vectors differ in length only those of the most frequent length do
(of equally frequent ones the longest). Repeated vectors count once when the components are fitted; all
rows are whitened. Directions without any variance have no component, so a table with fewer
than two different vectors gives no rows. Other columns are kept; the names ``deviation`` and ``whitened`` are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import combinations_with_replacement, groupby
from math import log2, prod, sqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.storage import stored
from kontor.llm.workers import send_package

ROOT_BITS = 200  # binary digits of a root, counted from the largest root possible
DIGITS = 130
WORD = 31  # primes are just below 2 ** WORD, so products of two residues fit 64 bits
MATRICES_AT_ONCE = 1 << 20  # residues that a task holds at a time


@dataclass(frozen=True)
class Whitening:
    """Principal components of ``n`` distinct vectors with component sums ``sums``."""

    n: int
    sums: list[int]
    variances: list[float]  # of each component, falling
    explained: list[float]  # shares of the total variance
    components: list[list[float]]  # unit vectors
    identity_error: float  # largest entry of the whitened vectors' covariance minus the identity


def _totals(vectors: DataFrame, column: str, width: int, exact: bool) -> list[list]:
    """Sums of the products of all pairs of dimensions, of which the last is always 1."""
    kind = "decimal(38,0)" if exact else "double"

    def run(batches):
        import numpy as np
        import pandas as pd

        total = np.zeros((width + 1, width + 1), object if exact else float)
        for batch in batches:
            rows = np.stack(batch[column].to_numpy())
            rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
            if not exact:
                total += rows.T @ rows
                continue
            # differences from one vector are small, so their products can be added up in floating point
            first = rows[0].copy()
            near = rows - first
            fits = int(np.abs(near).max()) ** 2 * len(near) < 1 << 53
            near = near.astype(float if fits else object)
            sums, products = near.sum(axis=0), near.T @ near
            sums, products = (np.vectorize(int, otypes=[object])(x) for x in (sums, products))
            first = first.astype(object)
            total += products + np.outer(first, sums) + np.outer(sums, first) + len(near) * np.outer(first, first)
        pairs = [*combinations_with_replacement(range(width + 1), 2)]
        values = [total[pair] for pair in pairs]
        yield pd.DataFrame({"i": [i for i, _ in pairs], "j": [j for _, j in pairs], "value": [*map(Decimal, values)] if exact else values})

    sums = vectors.select(column).mapInPandas(run, f"i int, j int, value {kind}").groupBy("i", "j").agg(F.sum("value").alias("value"))
    found = [[0] * (width + 1) for _ in range(width + 1)]
    for i, j, value in sums.collect():  # one row for each pair of dimensions
        found[i][j] = found[j][i] = int(value) if exact else value
    return found


def primes_below(bound: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``bound``."""
    import numpy as np

    small = np.ones(int(bound**0.5) + 2, bool)
    small[:2] = False
    for p in range(2, int(len(small) ** 0.5) + 1):
        if small[p]:
            small[p * p :: p] = False
    found: list[int] = []
    span = 1 << 20
    for end in range(bound, span, -span):
        start = end - span
        prime = np.ones(span, bool)
        for p in np.flatnonzero(small).tolist():
            prime[max(p * p - start, -start % p) :: p] = False
        found += (np.flatnonzero(prime)[::-1] + start).tolist()
        if len(found) >= count:
            return found[:count]
    raise ValueError(f"there are fewer than {count} primes of this size")


def characteristic_residues(matrix: list[list[int]], primes: list[int]):
    """Coefficients of det(x - matrix), constant first, modulo each of ``primes``: one row for each prime."""
    import numpy as np

    d, p = len(matrix), np.array(primes, np.int64)
    column, square = p[:, None], p[:, None, None]
    h = np.stack([(np.array(matrix, object) % q).astype(np.int64) for q in primes])
    each = np.arange(len(primes))
    for m in range(1, d - 1):
        # bring a number other than 0 below the diagonal, changing rows and columns alike
        pivot = m + (h[:, m:, m - 1] != 0).argmax(axis=1)
        h[each, m], h[each, pivot] = h[each, pivot], h[each, m]
        h[each, :, m], h[each, :, pivot] = h[each, :, pivot], h[each, :, m]
        inverse = np.array([pow(int(a), -1, q) if a else 0 for a, q in zip(h[:, m, m - 1], primes)])
        factor = h[:, m + 1 :, m - 1] * inverse[:, None] % column
        h[:, m + 1 :] = (h[:, m + 1 :] - factor[:, :, None] * h[:, m, None, :] % square) % square
        h[:, :, m] = (h[:, :, m] + (h[:, :, m + 1 :] * factor[:, None, :] % square).sum(axis=2)) % column
    # polynomials of the leading blocks
    found = np.zeros((d + 1, len(primes), d + 1), np.int64)
    found[0, :, 0] = 1
    for k in range(1, d + 1):
        found[k, :, 1:] = found[k - 1, :, :-1]
        below = np.ones(len(primes), np.int64)
        for i in range(k, 0, -1):
            found[k] = (found[k] - found[i - 1] * (h[:, i - 1, k - 1] * below % p)[:, None] % column) % column
            if i > 1:
                below = below * h[:, i - 1, i - 2] % p
    return found[d]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Coefficients of det(x - matrix), constant first, for a symmetric matrix without negative eigenvalues."""
    d, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    # the coefficients' sizes add up to the product of 1 + root, which is largest if all roots are equal
    bits = d * log2(1 + Fraction(trace, d)) + 2
    primes = primes_below(1 << WORD, int(bits / (WORD - 1)) + 2)
    at_once = max(1, MATRICES_AT_ONCE // (d * d))

    def run(batches):
        import pandas as pd

        for batch in batches:
            for start in range(0, len(batch), at_once):
                some = batch["prime"].iloc[start : start + at_once].tolist()
                yield pd.DataFrame({"prime": some, "residues": [*characteristic_residues(matrix, some)]})

    table = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(spark.sparkContext.defaultParallelism)
    modulus, coefficients = prod(primes), [0] * (d + 1)
    for prime, residues in table.mapInPandas(run, "prime long, residues array<long>").collect():
        rest = modulus // prime
        factor = rest * pow(rest, -1, prime)
        coefficients = [(c + r * factor) % modulus for c, r in zip(coefficients, residues)]
    return [c - modulus if 2 * c > modulus else c for c in coefficients]


def largest_roots(polynomial: list[int], count: int) -> list[Fraction]:
    """The ``count`` largest of the positive roots, equal ones repeated, of a polynomial with real roots only."""
    d = len(polynomial) - 1
    sum_of_roots = -polynomial[-2]
    scale = max(0, ROOT_BITS - sum_of_roots.bit_length())
    scaled = [c << scale * (d - k) for k, c in enumerate(polynomial)]

    def above(t: int) -> int:
        """Roots above ``t``: sign changes of the polynomial moved by ``t``."""
        moved = scaled[::-1]
        for end in range(d + 1, 1, -1):
            for k in range(1, end):
                moved[k] += t * moved[k - 1]
        signs = [c > 0 for c in moved if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def is_above(t: int, parity: int) -> bool:
        """Whether the only root of an interval is above its point ``t``, with ``parity`` roots beyond the interval."""
        value = 0
        for c in reversed(scaled):
            value = value * t + c
        return value != 0 and (value < 0) != (parity % 2 == 1)

    top = (sum_of_roots << scale) + 1
    found: list[Fraction] = []
    open_intervals = [(0, top, above(0), 0)]  # roots above the lower end and above the upper end
    while open_intervals and len(found) < count:
        low, high, from_low, from_high = open_intervals.pop()
        if from_low == from_high:
            continue
        if from_low == from_high + 1:
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (middle, high) if is_above(middle, from_high) else (low, middle)
        if high - low == 1:
            found += [Fraction(high, 1 << scale)] * (from_low - from_high)
            continue
        middle = (low + high) // 2
        at_middle = above(middle)
        open_intervals += [(low, middle, from_low, at_middle), (middle, high, at_middle, from_high)]
    return found[:count]


def null_space(matrix: list[list[int]], root: Fraction, size: int) -> list[list[float]]:
    """``size`` orthogonal unit vectors that ``matrix`` stretches by ``root``."""
    import numpy as np

    d = len(matrix)
    with localcontext(prec=DIGITS):
        shifted = np.array([[Decimal(x) for x in row] for row in matrix], object)
        shifted[np.arange(d), np.arange(d)] -= Decimal(root.numerator) / root.denominator
        least = Decimal(max(abs(x) for row in matrix for x in row)).scaleb(-DIGITS)
        # uneven starting vectors, which no regular matrix is likely to map to 0
        found = np.array([[Decimal((i + 1) * (i + 3 + k) % 101 + 1) for k in range(size)] for i in range(d)], object)
        for _ in range(2):
            a = np.hstack([shifted, found])
            for k in range(d):
                pivot = k + int(np.abs(a[k:, k]).argmax())
                a[[k, pivot]] = a[[pivot, k]]
                if abs(a[k, k]) < least:
                    a[k, k] = least
                a[k + 1 :, k:] -= np.outer(a[k + 1 :, k] / a[k, k], a[k, k:])
            found = a[:, d:]
            for k in range(d - 1, -1, -1):
                found[k] = (found[k] - a[k, k + 1 : d] @ found[k + 1 :] if k + 1 < d else found[k]) / a[k, k]
            for k in range(size):
                for _ in range(2):
                    for before in range(k):
                        found[:, k] -= found[:, before] * (found[:, before] @ found[:, k])
                    found[:, k] /= (found[:, k] @ found[:, k]).sqrt()
        return [[float(x) for x in vector] for vector in found.T]


def _principal_components(spark: SparkSession, matrix: list[list[int]], roots: list[Fraction]) -> list[list[float]]:
    groups, first = [], 0
    for root, equal in groupby(roots):
        size = len([*equal])
        groups.append((first, str(root), size))
        first += size

    def run(batches):
        import pandas as pd

        for batch in batches:
            for start, root, size in batch.itertuples(index=False):
                vectors = null_space(matrix, Fraction(root), size)
                yield pd.DataFrame({"place": range(start, start + size), "vector": vectors})

    table = spark.createDataFrame(groups, "place int, root string, size int").repartition(len(groups), "place")
    return [v for _, v in sorted(table.mapInPandas(run, "place int, vector array<double>").collect())]


def fit(vectors: DataFrame, column: str, components: int = 16) -> Whitening:
    """Find the ``components`` directions of largest variance of the distinct vectors in ``column`` (array<long>)."""
    spark = vectors.sparkSession
    send_package(spark)
    distinct = stored(vectors.select(F.col(column).alias("x")).filter("x is not null and size(x) > 0").distinct(), "distinct-vectors")
    widths = vectors.groupBy(F.size(column).alias("width")).count().filter("width > 0")
    widest = widths.orderBy(F.desc("count"), F.desc("width")).first()
    if widest is None:
        return Whitening(0, [], [], [], [], 0.0)
    width = widest["width"]
    distinct = distinct.filter(F.size("x") == width)
    products = _totals(distinct, "x", width, exact=True)
    n, sums = products[width][width], products[width][:width]
    scatter = [[n * products[i][j] - sums[i] * sums[j] for j in range(width)] for i in range(width)]
    trace = sum(scatter[i][i] for i in range(width))
    if not trace:
        return Whitening(n, sums, [], [], [], 0.0)
    roots = largest_roots(characteristic_polynomial(spark, scatter), components)
    found = Whitening(
        n, sums, [float(r / n**2) for r in roots], [float(r / trace) for r in roots],
        _principal_components(spark, scatter, roots), 0.0,
    )
    return Whitening(**{**vars(found), "identity_error": _identity_error(distinct, found)})


def _identity_error(distinct: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, measured over the fitted rows."""
    k = len(fitted.components)
    totals = _totals(whiten(distinct, fitted, "x"), "whitened", k, exact=False)
    means = [totals[i][k] / fitted.n for i in range(k)]
    return max(
        abs(totals[i][j] / fitted.n - means[i] * means[j] - (i == j)) for i in range(k) for j in range(k)
    )


def whiten(vectors: DataFrame, fitted: Whitening, column: str) -> DataFrame:
    """Add ``whitened``, the vector's coordinates along the components, each with variance 1, and ``deviation``.

    ``deviation`` is the exact squared length of ``n`` times the vector less the sums. It raises an error
    where that exceeds a long, from tens of millions of distinct vectors on.
    """
    send_package(vectors.sparkSession)
    n, sums, width = fitted.n, fitted.sums, len(fitted.sums)
    directions = [[x / sqrt(v) for x in c] for c, v in zip(fitted.components, fitted.variances)]

    def run(lists):
        import numpy as np
        import pyarrow as pa

        rows = lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        size = max(int(np.abs(rows).max(initial=0)) * n, *map(abs, sums))
        rows = rows.astype(np.int64 if size < 1 << 62 else object) * n - np.array(sums, np.int64 if size < 1 << 62 else object)
        exact = rows if int(np.abs(rows).max(initial=0)) ** 2 * width < 1 << 63 else rows.astype(object)
        values = (rows.astype(float) / n) @ np.array(directions).T
        flat, ends = pa.array(values.ravel()), pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(directions))
        return pa.StructArray.from_arrays(
            [pa.array((exact * exact).sum(axis=1), pa.int64()), pa.ListArray.from_arrays(ends, flat)], ["deviation", "whitened"]
        )

    kept = vectors.filter(F.size(column) == width if directions else F.lit(False))
    if not directions:
        return kept.withColumns({"deviation": F.lit(0).cast("long"), "whitened": F.array().cast("array<double>")})
    both = F.arrow_udf(run, "deviation long, whitened array<double>", F.ArrowUDFType.SCALAR)(F.col(column))
    others = [F.col(f"`{c}`") for c in kept.columns if c not in ("deviation", "whitened")]
    return kept.select(*others, both.alias("_both")).select(*others, "_both.*")
