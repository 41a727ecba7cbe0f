"""Exact top-k search by inner product with a three-phase uniform threshold.

A score is the sum of the partial scores of ``parts`` groups of components.

1. Each block of candidates lists its best partial scores of every part for each
   query and adds up the scores of the vectors on these lists. The k-th largest
   sum found anywhere is a cutoff that the k-th best score cannot be below.
2. The cutoffs go to all blocks. A vector whose score reaches the cutoff has some
   part that reaches the cutoff divided by ``parts``; only such entries are
   collected.
3. The other parts of these entries are added, and those that reach the cutoff
   are ranked.

Queries and candidates meet in blocks of a fixed number of rows, so no task and
no broadcast grows with the data. Vectors are compared with vectors of the same
length only. Null vectors and vectors with null or non-finite components take no
part. Equal scores are ranked by the smaller id; ids must be unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kontor.llm.workers import send_package

PARTS = 4
# Rows of a block, on average. Blocks of one size copy the fewest rows for the memory that two of them take.
CANDIDATES = 8_192
QUERIES = 8_192
ROWS = 128  # queries compared at once
NO_SCORE = -(1 << 63)
FOUND = "query_id long, vec_id long, score long"


def quantised(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of each component, or null if the vector takes no part."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))))


def _matrix(vectors):
    import numpy as np

    rows = np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, 0), np.int64)
    return rows.astype(np.int64)


def _matrices(queries, candidates):
    """The vectors of both blocks, in single precision if that holds every score exactly."""
    import numpy as np

    both = _matrix(queries["v"]), _matrix(candidates["v"])
    largest = [max(float(m.max(initial=0)), -float(m.min(initial=0))) for m in both]
    if max(largest) < 2**24 and largest[0] * largest[1] * max(1, both[0].shape[1]) < 2**24:
        return tuple(m.astype(np.float32) for m in both)
    return both


def _partial_scores(queries, candidates, parts: int):
    """Scores of each part: array of part, query, candidate. Whole numbers, exact."""
    import numpy as np

    cuts = np.array_split(np.arange(queries.shape[1]), parts)
    if queries.dtype == np.float32:
        return np.stack([queries[:, c] @ candidates[:, c].T for c in cuts])
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * max(1, queries.shape[1])
    kind = np.float64 if bound < 2**53 else np.int64
    return np.stack([queries[:, c].astype(kind) @ candidates[:, c].astype(kind).T for c in cuts]).astype(np.int64, copy=False)


def _candidate_sums(k: int, parts: int):
    """Phase 1 for a block of queries and a block of candidates."""

    def run(_, queries, candidates):
        import numpy as np
        import pandas as pd

        own, ids = queries["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
        found = [pd.DataFrame({"query_id": own[:0], "score": np.zeros(0, np.int64)})]
        left, right = _matrices(queries, candidates) if len(own) and len(ids) else ((), ())
        n = min(k + 1, len(ids))  # the query itself may be among them
        for start in range(0, len(left), ROWS):
            some = own[start : start + ROWS]
            partial = _partial_scores(left[start : start + ROWS], right, parts)
            listed = np.sort(np.hstack([np.argpartition(p, len(ids) - n, axis=1)[:, -n:] for p in partial]), axis=1)
            total = sum(np.take_along_axis(p, listed, axis=1) for p in partial).astype(np.int64)
            again = np.diff(listed, axis=1, prepend=-1) == 0  # on the lists of several parts
            total[again | (ids[listed] == some[:, None])] = NO_SCORE
            best = np.sort(total, axis=1)[:, -k:]
            query, place = np.nonzero(best > NO_SCORE)
            found.append(pd.DataFrame({"query_id": some[query], "score": best[query, place]}))
        return pd.concat(found)

    return run


def _reaching_cutoff(parts: int):
    """Phases 2 and 3 for a block of queries and a block of candidates."""

    def run(_, queries, candidates):
        import numpy as np
        import pandas as pd

        own, ids = queries["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
        found = [pd.DataFrame({"query_id": own[:0], "vec_id": ids[:0], "score": np.zeros(0, np.int64)})]
        left, right = _matrices(queries, candidates) if len(own) and len(ids) else ((), ())
        for start in range(0, len(left), ROWS):
            some, cutoff = own[start : start + ROWS], queries["cutoff"].to_numpy()[start : start + ROWS]
            partial = _partial_scores(left[start : start + ROWS], right, parts)
            least = -(-cutoff // parts)  # the cutoff divided by the parts, rounded up
            reached = np.flatnonzero(partial.max(axis=0) >= least[:, None].astype(partial.dtype))
            score = sum(p.ravel()[reached] for p in partial).astype(np.int64)
            query, vec = np.divmod(reached, len(ids))
            keep = (score >= cutoff[query]) & (some[query] != ids[vec])
            found.append(pd.DataFrame({"query_id": some[query[keep]], "vec_id": ids[vec[keep]], "score": score[keep]}))
        return pd.concat(found)

    return run


def search(queries: DataFrame, candidates: DataFrame, k: int = 20, parts: int = PARTS) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best candidates of each query, itself left out.

    Both tables have ``vec_id`` and ``v``, an array of whole numbers; rows whose ``v`` is null are ignored.
    """
    # new column names keep the two sides apart when one table is searched in itself
    queries, candidates = (
        df.filter("v is not null").toDF(*df.columns).select("vec_id", "v", F.size("v").alias("width")) for df in (queries, candidates)
    )
    send_package(queries.sparkSession)
    query_blocks = max(1, -(-queries.count() // QUERIES))
    blocks = max(1, -(-candidates.count() // CANDIDATES))
    own_block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    all_blocks = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = ["width", "query_block", "block"]
    right = candidates.withColumn("block", own_block(blocks)).withColumn("query_block", all_blocks(query_blocks)).groupBy(key)

    def meet(left: DataFrame, run, schema: str) -> DataFrame:
        left = left.withColumn("query_block", own_block(query_blocks)).withColumn("block", all_blocks(blocks))
        return left.groupBy(key).cogroup(right).applyInPandas(run, schema)

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"))
    sums = meet(queries, _candidate_sums(k, parts), "query_id long, score long")
    cutoffs = (
        sums.withColumn("place", F.row_number().over(by_score))
        .filter(F.col("place") <= k)
        .groupBy("query_id")
        # with fewer than k sums every candidate is wanted
        .agg(F.when(F.count(F.lit(1)) == k, F.min("score")).otherwise(F.lit(-(1 << 62))).alias("cutoff"))
    )
    informed = queries.join(cutoffs.withColumnRenamed("query_id", "vec_id"), "vec_id")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        meet(informed, _reaching_cutoff(parts), FOUND)
        .withColumn("rank", F.row_number().over(ranked))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
