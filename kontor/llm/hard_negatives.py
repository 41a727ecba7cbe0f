"""Hard negatives: vectors of another label that score close to an anchor's positives.

A score is the inner product with the anchor. The rows are parted into areas around rows drawn by hash, in
blocks of about ``BLOCK`` rows, and every block gets a cover tree. An added dimension brings all its vectors to
the same length. The children of a node are its farthest points, one after the other, so their
covering radii shrink from level to level. On the sphere, the radius is an angle around the node's centre
that bounds the inner product of everything below it, from above and from below.

A search descends to the node with the highest bound first. It skips nodes that lie outside the wanted
window of scores or cannot reach the best rows found so far, and computes exact scores in the
leaves. The roots are the top level: an anchor goes to the blocks that its window reaches only.

Rows with a null label, a null vector or an empty one take no part, and where vectors differ in length only those
of the most frequent length do (of equally frequent ones the longest). Equal scores are ranked by the smaller id. An
anchor is no candidate of its own; every other row is, repeated or not. Anchors without a positive, and
positives without a negative, give no rows. Extra columns are ignored.
"""

from __future__ import annotations

import pickle
from decimal import Decimal
from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kontor.llm.storage import stored
from kontor.llm.workers import send_package

BLOCK = 8_192  # rows of a tree, on average
REQUESTS = 16_384  # anchors that meet a tree in one task, on average
LEAF = 1_024  # rows
BRANCHES = 16
NO_LIMIT = 1 << 62
SLACK = 1e-6  # of the largest possible score, for rounding in the bounds
FOUND = "anchor_id long, place long, vec_id long, score long"


def score_bounds(queries, centres, radii, sphere):
    """Lowest and highest inner product of each query with any vector within ``radii`` of ``centres``.

    All vectors lie on spheres around 0 of radius ``sphere``. Two arrays: query, centre.
    """
    import numpy as np

    largest = np.linalg.norm(queries, axis=1)[:, None] * np.maximum(sphere, 1e-300)
    between = np.arccos(np.clip(queries @ centres[:, : queries.shape[1]].T / np.maximum(largest, 1e-300), -1, 1))
    around = 2 * np.arcsin(np.clip(radii / np.maximum(2 * sphere, 1e-300), 0, 1))
    slack = SLACK * (1 + largest)
    lowest = largest * np.cos(np.minimum(between + around, np.pi)) - slack
    return lowest, largest * np.cos(np.maximum(between - around, 0)) + slack


def exact_kind(length: float) -> str:
    """The smallest kind of number that holds all sums of products of whole-number vectors up to this length."""
    return "float32" if length < 1 << 12 else "float64" if length < 1 << 26 else "int64"


class CoverTree:
    """Cover tree over whole-number vectors with ids and labels."""

    def __init__(self, ids, labels, vectors):
        import numpy as np

        squares = (vectors.astype(float) ** 2).sum(axis=1)
        self.sphere = float(np.sqrt(squares.max()))
        points = np.hstack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]])
        order = np.arange(len(ids))
        centres, self.radii, self.children, self.rows = [], [], [], []
        waiting = [(0, len(ids), 0, None)]  # rows from and to, centre, parent
        while waiting:
            start, end, centre, parent = waiting.pop()
            node, members = len(centres), order[start:end].copy()
            away = np.linalg.norm(points[members] - points[centre], axis=1)
            centres.append(points[centre])
            self.radii.append(float(away.max()))
            self.children.append([])
            self.rows.append((start, end))
            if parent is not None:
                self.children[parent].append(node)
            if len(members) <= LEAF or not away.max():
                continue
            chosen, nearest = [centre], np.zeros(len(members), int)
            while len(chosen) < BRANCHES and away.max() > 0:
                chosen.append(members[away.argmax()])
                other = np.linalg.norm(points[members] - points[chosen[-1]], axis=1)
                nearest[other < away] = len(chosen) - 1
                away = np.minimum(away, other)
            order[start:end] = members[np.argsort(nearest, kind="stable")]
            ends = start + np.cumsum(np.bincount(nearest, minlength=len(chosen)))
            waiting += [(a, b, c, node) for a, b, c in zip([start, *ends], ends, chosen) if a < b]
        self.centres, self.radii = np.array(centres), np.array(self.radii)
        self.ids, self.labels, self.places = ids[order], labels[order], np.arange(len(ids))
        self.vectors = vectors[order].astype(exact_kind(self.sphere))

    def search(self, query, bounds, wanted, windows, k: int):
        """Rows of the ``k`` highest scores in each window of lowest and highest score, as ids and scores.

        ``bounds`` are those of all nodes, ``wanted`` tells which rows count. Equal scores: smaller ids first.
        Leaves are opened in the order of their bounds, and at each step as many rows as before in all.
        """
        import numpy as np

        lowest, highest = (side.tolist() for side in bounds)
        windows, kind = [*windows], exact_kind(max(self.sphere, float(np.linalg.norm(query.astype(float)))))
        query = query.astype(kind)
        ids = scores = np.zeros(0, np.int64)  # all rows found in some window, best first
        heap, seen = [(-highest[0], 0)], 0
        while heap:
            opened, size = [], 0
            while heap and size <= seen:
                bound, node = heappop(heap)
                if not any(-bound >= least and lowest[node] <= most for least, most in windows):
                    continue
                if self.children[node]:
                    for child in self.children[node]:
                        heappush(heap, (-highest[child], child))
                else:
                    opened.append(self.rows[node])
                    size += self.rows[node][1] - self.rows[node][0]
            if not opened:
                break
            seen += size
            spans = _joined(sorted(opened))
            found = np.concatenate([self.vectors[a:b].astype(kind, copy=False) @ query for a, b in spans])
            hits = np.flatnonzero((found >= min(least for least, _ in windows)) & (found <= max(most for _, most in windows)))
            rows = np.concatenate([self.places[a:b] for a, b in spans])[hits]
            ids = np.concatenate([ids, self.ids[rows[wanted[rows]]]])
            scores = np.concatenate([scores, found[hits[wanted[rows]]].astype(np.int64)])
            order = np.lexsort((ids, -scores))
            ids, scores = ids[order], scores[order]
            for w, (least, most) in enumerate(windows):
                last = np.searchsorted(-scores, -most) + k - 1
                if last < len(scores):
                    windows[w] = max(least, int(scores[last])), most
        found = []
        for least, most in windows:
            start, end = np.searchsorted(-scores, -most), np.searchsorted(-scores, -least, side="right")
            found.append((ids[start : min(end, start + k)], scores[start : min(end, start + k)]))
        return found


def _joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges, of which neighbours that meet become one."""
    starts = [a for (_, before), (a, _) in zip([(0, -1), *ranges], ranges) if a != before]
    ends = [b for (_, b), (after, _) in zip(ranges, [*ranges[1:], (-1, 0)]) if b != after]
    return [*zip(starts, ends)]


def _matrix(column):
    import numpy as np

    return np.stack(column.to_numpy()).astype(np.int64)


def _and_number(df: DataFrame, name: str) -> StructType:
    """The schema of ``df`` with one more column of whole numbers."""
    return StructType([*df.schema.fields, StructField(name, LongType())])


def in_blocks(vectors: DataFrame) -> DataFrame:
    """Add ``block``: rows near each other share one, and none has many more than ``BLOCK`` rows."""
    areas = -(-vectors.count() // BLOCK)
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(areas).select("v").toPandas()["v"]  # one row in BLOCK

    def run(batches):
        import numpy as np

        centres = _matrix(drawn).astype(float)
        for batch in batches:
            nearest = [np.zeros(0, int)]
            for start in range(0, len(batch), 256):
                rows = _matrix(batch["v"].iloc[start : start + 256]).astype(float)
                nearest.append(((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1))
            yield batch.assign(area=np.concatenate(nearest))

    placed = vectors.mapInPandas(run, _and_number(vectors, "area")) if areas > 1 else vectors.withColumn("area", F.lit(0).cast("long"))
    placed = stored(placed, "vector-areas")
    # one row for each of the areas
    parts = placed.groupBy("area").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    return placed.join(F.broadcast(parts), "area").withColumn("block", F.col("area") * (1 << 32) + part).drop("area", "parts")


def plant(blocks: DataFrame) -> DataFrame:
    """The cover tree of each block: block, tree, and the root's centre, radius and sphere."""

    def run(rows):
        import pandas as pd

        tree = CoverTree(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["v"]))
        return pd.DataFrame({
            "block": rows["block"].iloc[:1], "tree": [pickle.dumps(tree)], "centre": [tree.centres[0]],
            "radius": tree.radii[:1], "sphere": [tree.sphere],
        })

    schema = "block long, tree binary, centre array<double>, radius double, sphere double"
    return stored(blocks.groupBy("block").applyInPandas(run, schema), "cover-trees")


def reach(requests: DataFrame, trees: DataFrame) -> DataFrame:
    """Each request once for every block in which some score may lie in one of its windows."""
    roots = trees.select("block", "centre", "radius", "sphere").toPandas()  # one row in about BLOCK

    def run(batches):
        import numpy as np

        centres, blocks = np.stack(roots["centre"].to_numpy()), roots["block"].to_numpy()
        for batch in batches:
            for start in range(0, len(batch), 256):
                some = batch.iloc[start : start + 256]
                lowest, highest = score_bounds(_matrix(some["v"]).astype(float), centres, roots["radius"].to_numpy(), roots["sphere"].to_numpy())
                least, most = some["least"].map(min).to_numpy()[:, None], some["most"].map(max).to_numpy()[:, None]
                request, block = np.nonzero((highest >= least) & (lowest <= most))
                yield some.iloc[request].assign(block=blocks[block])

    return requests.mapInPandas(run, _and_number(requests, "block"))


def search(requests: DataFrame, trees: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of the trees in each window of each request: anchor_id, place, vec_id, score.

    Requests have anchor_id, label, v, the block to look in, and for each window an entry in the arrays
    places, least and most. Rows count if their label is the request's, or if it is not.
    """
    groups = max(1, -(-requests.select("anchor_id").distinct().count() // REQUESTS))
    requests = requests.withColumn("part", F.pmod(F.xxhash64("anchor_id"), F.lit(groups)))
    trees = trees.select("block", "tree", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("part"))

    def run(asked, planted):
        import numpy as np
        import pandas as pd

        found = [pd.DataFrame({"anchor_id": [], "place": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(asked) and len(planted):
            tree = pickle.loads(planted["tree"].iloc[0])
            for start in range(0, len(asked), 256):
                some = asked.iloc[start : start + 256]
                queries = _matrix(some["v"])
                bounds = score_bounds(queries.astype(float), tree.centres, tree.radii, tree.sphere)
                for i, row in enumerate(some.itertuples()):
                    wanted = ((tree.labels == row.label) == same_label) & (tree.ids != row.anchor_id)
                    windows = [*zip(row.least, row.most)]
                    best = tree.search(queries[i], [b[i] for b in bounds], wanted, windows, k)
                    for place, (ids, scores) in zip(row.places, best):
                        if len(ids):
                            found.append(pd.DataFrame({"anchor_id": row.anchor_id, "place": place, "vec_id": ids, "score": scores}))
        return pd.concat(found)

    met = requests.groupBy("block", "part").cogroup(trees.groupBy("block", "part")).applyInPandas(run, FOUND)
    ranked = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)


def mine(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
    low: Decimal = Decimal("0.3"), high: Decimal = Decimal("0.9"),
) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    ``vectors`` has vec_id, label and v (array of whole numbers); ``anchors`` tells which rows are anchors. Their positives are
    the ``positives`` best rows of the same label. For each, the ``negatives`` best rows of other labels are
    returned whose score is between ``low`` and ``high`` times the positive's: anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score.
    """
    spark = vectors.sparkSession
    send_package(spark)
    vectors = vectors.select("vec_id", "label", "v", anchors.alias("is_anchor")).filter("label is not null and size(v) > 0")
    usual = vectors.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if usual is None:
        schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return spark.createDataFrame([], schema)
    blocks = stored(in_blocks(vectors.filter(F.size("v") == usual["width"])), "vector-blocks")
    trees = plant(blocks.drop("is_anchor"))

    def window(least: Column, most: Column, place: Column) -> list[Column]:
        columns = {"places": place, "least": least, "most": most}
        return [F.array(c.cast("long")).alias(name) for name, c in columns.items()]

    asked = blocks.filter("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "v", "block")
    # the anchor's own block gives a score that its positives have at least
    nearby = search(asked.select("*", *window(F.lit(-NO_LIMIT), F.lit(NO_LIMIT), F.lit(0))), trees, positives, same_label=True)
    reached = nearby.groupBy("anchor_id").agg(F.when(F.count(F.lit(1)) == positives, F.min("score")).alias("reached"))
    asked = asked.drop("block")
    everywhere = asked.join(reached, "anchor_id", "left").select(
        *asked.columns, *window(F.coalesce("reached", F.lit(-NO_LIMIT)), F.lit(NO_LIMIT), F.lit(0))
    )
    best = stored(search(reach(everywhere, trees), trees, positives, same_label=True), "positives")

    score = F.col("score").cast("decimal(20,0)")
    windows = best.groupBy("anchor_id").agg(
        F.collect_list(F.struct(  # at most one for each positive
            F.col("vec_id").alias("place"), F.ceil(score * F.lit(low)).cast("long").alias("least"), F.floor(score * F.lit(high)).cast("long").alias("most")
        )).alias("w")
    )
    between = asked.join(windows, "anchor_id").select(
        *asked.columns, F.col("w.place").alias("places"), F.col("w.least").alias("least"), F.col("w.most").alias("most")
    )
    hard = search(reach(between, trees), trees, negatives, same_label=False)
    scores = best.select("anchor_id", F.col("vec_id").alias("place"), F.col("score").alias("positive_score"))
    return hard.join(scores, ["anchor_id", "place"]).select(
        "anchor_id", F.col("place").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
