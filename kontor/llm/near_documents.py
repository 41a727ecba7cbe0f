"""Documents whose word shingles are similar, found by chosen paths.

Each text is a set of five-word shingles, summed up by ``COORDINATES`` minimum
hashes: two texts agree on each with a probability equal to their Jaccard
similarity. A run starts with all texts in one bucket and splits buckets by the
value of coordinates drawn for the bucket, ``1 / similarity`` of them on average,
until a bucket is small; then its members are compared with each other. Runs are
repeated until a pair at the threshold is met with the target recall. Texts that
the minimum hashes hold for candidates are compared by their whole shingle sets.

Equal texts form one class and take part once. Links are counted between
different texts, each once, and pairs are never emitted. Null texts, and texts
without words, have no shingles and no links; they form classes of their own.
The key must be unique and not null; an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.llm.buckets import by_meeting, comparable, meetings, of_one_size, overlaps, roots, whole_meetings
from kontor.llm.components import connected_groups
from kontor.llm.hashed_words import mixed, shingles, slices
from kontor.llm.storage import stored
from kontor.llm.workers import send_package

SIMILARITY = 0.8
RECALL = 0.9999
COORDINATES = 64
SMALL = 256  # members of a bucket that is not split further
DEPTH = 3  # splits, after which a bucket is compared in chunks whatever its size
MARGIN = 0.2  # by which the minimum hashes may fall short of the similarity (four standard deviations)


def runs_needed(similarity: float, recall: float) -> int:
    """Runs after which a pair of the given similarity was in one compared bucket with probability ``recall``."""
    second = 1 / similarity - 1  # the probability that a bucket draws a second coordinate
    met = 1.0
    for _ in range(DEPTH):
        one = similarity * met
        met = (1 - second) * one + second * (1 - (1 - one) ** 2)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def _signatures(texts):
    """Minimum hashes of each text's shingles: array of text, coordinate."""
    import numpy as np

    sets = shingles(texts)
    seeds = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    out = np.zeros((len(sets), COORDINATES), np.uint32)
    filled = [i for i, s in enumerate(sets) if len(s)]
    if filled:
        flat = np.concatenate([sets[i] for i in filled])
        starts = np.cumsum([0, *(len(sets[i]) for i in filled)])[:-1]
        for n, seed in enumerate(seeds):
            out[filled, n] = np.minimum.reduceat(mixed(flat ^ seed) >> np.uint64(32), starts)
    return out, np.array([len(s) for s in sets])


def _split(ids, signatures, paths, similarity: float):
    """Members of the buckets below each bucket: (id, bucket)."""
    import numpy as np
    import pandas as pd

    u = np.uint64
    draw = mixed(paths ^ u(0x5851F42D4C957F2D))
    found = []
    for extra in (False, True):
        chosen = (mixed(draw + u(1 + extra)) % u(COORDINATES)).astype(np.int64)
        takes = (draw >> u(11)) / 2.0**53 < 1 / similarity - 1 if extra else np.ones(len(ids), bool)
        if extra:  # a second coordinate differs from the first
            first = (mixed(draw + u(1)) % u(COORDINATES)).astype(np.int64)
            chosen = np.where(chosen == first, (chosen + 1) % COORDINATES, chosen)
        value = signatures[np.arange(len(ids)), chosen].astype(u)
        below = mixed(mixed(paths + u(3) + chosen.astype(u)) ^ value)
        found.append(pd.DataFrame({"id": ids[takes], "bucket": below[takes].view(np.int64)}))
    return pd.concat(found)


def _buckets(signatures: DataFrame, similarity: float, runs: int) -> DataFrame:
    """bucket, id of all buckets with several members whose members are to be compared."""

    def matrix(column):
        import numpy as np

        return np.frombuffer(b"".join(column), np.uint32).reshape(-1, COORDINATES)

    def begin(batches):
        import numpy as np

        for batch in batches:
            for run in range(runs):
                root = np.full(len(batch), mixed(np.array([run + 1], np.uint64))[0])
                yield _split(batch["id"].to_numpy(), matrix(batch["signature"]), root, similarity)

    def go_on(batches):
        import numpy as np

        for batch in batches:
            yield _split(batch["id"].to_numpy(), matrix(batch["signature"]), batch["bucket"].to_numpy().view(np.uint64), similarity)

    members, done = signatures.mapInPandas(begin, "id long, bucket long"), None
    for depth in range(1, DEPTH + 1):
        members = stored(members, "members")
        sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        shared = members.join(sizes, "bucket")
        small = shared.filter((F.col("n") <= SMALL) | F.lit(depth == DEPTH)).select("bucket", "id")
        done = small if done is None else done.union(small)
        large = shared.filter(F.col("n") > SMALL)
        if depth == DEPTH or large.isEmpty():
            return done
        members = large.join(signatures, "id").select("id", "bucket", "signature").mapInPandas(go_on, "id long, bucket long")
    return done


def _likely(batches, least: float):
    """Rows of meetings with a partner whose minimum hashes agree often enough."""
    import numpy as np

    for rows, starts, sizes in whole_meetings(batches):
        signatures = np.frombuffer(b"".join(rows["signature"]), np.uint32).reshape(-1, COORDINATES)
        chunk, keep = rows["chunk"].to_numpy(), np.zeros(len(rows), bool)
        for at in of_one_size(starts, sizes):
            equal = np.zeros((*at.shape, at.shape[1]), np.uint8)
            for coordinate in signatures.T:
                values = coordinate[at]
                equal += values[:, :, None] == values[:, None, :]
            near = (equal >= least * COORDINATES) & comparable(chunk[at])
            keep[at] = near.any(axis=1) | near.any(axis=2)
        yield rows.loc[keep, ["bucket", "meeting", "chunk", "id"]]


def _linked(batches, similarity: float):
    """id, links not counted in an earlier bucket, and the smallest id it is connected to in this meeting."""
    import numpy as np
    import pandas as pd

    for rows, starts, sizes in whole_meetings(batches):
        ids, chunk, bucket = (rows[c].to_numpy() for c in ("id", "chunk", "bucket"))
        found = []
        for start, size in zip(starts, sizes):
            own = slice(start, start + size)
            pairs = comparable(chunk[None, own])[0]
            earlier = [buckets[buckets < bucket[start]] for buckets in rows["buckets"].iloc[own]]
            pairs &= overlaps(earlier) == 0
            if not pairs.any():
                continue
            sets = shingles(rows["text"].iloc[own])
            common, lengths = overlaps(sets), np.array([len(s) for s in sets])
            near = pairs & (common > 0) & (common >= similarity * (lengths[:, None] + lengths - common) - 1e-4)
            near |= near.T
            links = near.sum(axis=1)
            some = links > 0
            found.append((ids[own][some], links[some], ids[own][roots(near)][some]))
        if found:
            yield pd.DataFrame(dict(zip(["id", "links", "root"], map(np.concatenate, zip(*found)))))


def near_documents(df: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``key``, class_id, links and group_id of every row.

    class_id is the smallest key with the same text, links the number of other
    texts that are similar, group_id the smallest key that is reached by links.
    """
    send_package(df.sparkSession)
    content = F.coalesce(F.col(text), F.lit(""))
    keyed = df.select(F.col(key).cast("long").alias("id"), F.xxhash64(content).alias("h1"), F.xxhash64(content, F.lit(1)).alias("h2"))
    firsts = keyed.groupBy("h1", "h2").agg(F.min("id").alias("class_id"))
    classes = stored(keyed.join(firsts, ["h1", "h2"]).select("id", "class_id"), "classes")
    own = classes.filter("id = class_id").select("id")
    texts = df.select(F.col(key).cast("long").alias("id"), content.alias("text"))

    def sign(batches):
        import pandas as pd

        for batch in slices(batches):
            signatures, sizes = _signatures(batch["text"])
            rows = pd.DataFrame({"id": batch["id"].to_numpy(), "signature": [s.tobytes() for s in signatures]})
            yield rows[sizes > 0]

    signatures = stored(texts.mapInPandas(sign, "id long, signature binary").join(own, "id", "left_semi"), "signatures")
    candidates = meetings(_buckets(signatures, similarity, runs_needed(similarity, recall)))
    likely = by_meeting(candidates.join(signatures, "id")).mapInPandas(
        lambda batches: _likely(batches, similarity - MARGIN), "bucket long, meeting long, chunk long, id long"
    )
    likely = stored(likely, "candidates")
    buckets = likely.groupBy("id").agg(F.collect_set("bucket").alias("buckets"))  # a few for each run
    wanted = texts.join(buckets.hint("merge"), "id")  # the candidates grow with the data and are never broadcast
    linked = by_meeting(likely.join(wanted, "id")).mapInPandas(lambda batches: _linked(batches, similarity), "id long, links long, root long")
    linked = stored(linked, "links")
    links = linked.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_groups(linked.select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = links.join(groups.withColumnRenamed("node", "id"), "id").withColumnRenamed("id", "class_id")
    return classes.join(found, "class_id", "left").select(
        F.col("id").alias(key), "class_id", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("group", "class_id").alias("group_id")
    )
