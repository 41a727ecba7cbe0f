"""Comparing the members of buckets without emitting their pairs.

A bucket of any size is cut into chunks of about ``chunk_rows`` members, and each
pair of chunks is compared by one task at a time. Buckets with the same members
are compared once.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.llm.storage import stored

CHUNK_ROWS = 512
MEETING = ["bucket", "meeting"]


def meetings(members: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """bucket, meeting, chunk, id: every two members (columns bucket, id) meet in one meeting of their bucket.

    Members of one chunk meet in the meeting of that chunk with itself; in other
    meetings only members of different chunks are to be compared.
    """
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = stored(members.join(sizes, "bucket"), "shared-buckets")
    contents = shared.groupBy("bucket", "n").agg(
        F.bit_xor(F.xxhash64("id")).alias("a"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("b")
    )
    distinct = contents.groupBy("n", "a", "b").agg(F.min("bucket").alias("bucket"))
    placed = (
        shared.select("bucket", "id").join(distinct.select("bucket", F.ceil(F.col("n") / chunk_rows).alias("chunks")), "bucket")
        .withColumn("chunk", F.pmod(F.xxhash64("id", F.lit(2)), "chunks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    )
    meeting = F.least("chunk", "other") * F.col("chunks") + F.greatest("chunk", "other")
    return placed.select("bucket", meeting.alias("meeting"), "chunk", "id")


def by_meeting(df: DataFrame) -> DataFrame:
    """Rows of one meeting in one partition, one after the other."""
    # A number of partitions is named so that many meetings of few bytes keep all cores busy.
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, *MEETING).sortWithinPartitions(*MEETING, "id")


def whole_meetings(batches) -> Iterator[tuple]:
    """(rows, starts, sizes): data frames of whole meetings, from sorted batches that may cut one in two."""
    import numpy as np
    import pandas as pd

    rest = None
    for batch in itertools.chain(batches, [None]):
        last = batch is None
        rows = rest if last else batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if rows is None or not len(rows):
            continue
        bucket, meeting = (rows[c].to_numpy() for c in MEETING)
        cuts = np.flatnonzero((bucket[1:] != bucket[:-1]) | (meeting[1:] != meeting[:-1])) + 1
        starts = np.concatenate([[0], cuts])
        sizes = np.diff(np.concatenate([starts, [len(rows)]]))
        if not last:
            rest = rows.iloc[starts[-1] :].reset_index(drop=True)
            starts, sizes = starts[:-1], sizes[:-1]
        if len(starts):
            yield rows, starts[sizes > 1], sizes[sizes > 1]


def of_one_size(starts, sizes) -> Iterator:
    """Row numbers of meetings of the same size, one meeting a line, so that they are compared at once."""
    import numpy as np

    for size in np.unique(sizes):
        same = starts[sizes == size]
        step = max(1, (1 << 21) // int(size) ** 2)
        for i in range(0, len(same), step):
            yield same[i : i + step, None] + np.arange(size)


def comparable(chunk):
    """Which pairs are a meeting's own: all of a single chunk, else those of different chunks. Upper half.

    ``chunk`` holds one meeting a line, and the result a square for each.
    """
    import numpy as np

    apart = chunk[:, :, None] != chunk[:, None, :]
    return np.triu(apart | ~apart.any(axis=(1, 2), keepdims=True), 1)


def overlaps(sets: list):
    """Number of common elements of each two arrays of distinct elements."""
    import numpy as np

    flat = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(flat, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    row, (_, column) = row[shared], np.unique(column[shared], return_inverse=True)
    total = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    step = max(1, (1 << 24) // len(sets))  # columns at a time
    for first in range(0, int(column.max(initial=-1)) + 1, step):
        a, b = np.searchsorted(column, [first, first + step])
        has = np.zeros((len(sets), int(column[b - 1]) - first + 1), np.float32)
        has[row[a:b], column[a:b] - first] = 1
        total += has @ has.T
    return total


def roots(linked):
    """The first row of each row's connected group, from a symmetric matrix of links."""
    import numpy as np

    label = np.arange(len(linked))
    while True:
        lower = np.minimum(label, np.where(linked, label, len(linked)).min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower
