"""Text probabilities by logistic context mixing.

Text is predicted bit by bit. For each of several context lengths it is known how often a
one and a zero followed the preceding bytes and the byte's bits so far. These predictions
are combined in the logistic domain by a set of weights, chosen by the place in the word
and by the longest context that was seen before, and refined by what really followed such a
prediction. The code length in bits is ``-log2`` of the text's probability.

A model is a Spark table of the distinct runs of ``LONGEST + 1`` bytes in the learned texts,
with their counts; it grows with the texts, and all contexts' counts follow from it. The
table is cut into buckets by a hash of the last ``SHARED`` context bytes, so a bucket
holds every run that longer contexts need. Shorter contexts come from a table of at most
``256 ** SHARED`` rows that every task gets. Weights are learned online in each bucket,
without the bit's own count, and averaged.

A bit's cost depends on the last bytes only. Scoring therefore finds the distinct runs of
chunks of the scored texts, joins them to the model and adds their costs up.

Texts are put into lower case (A-Z), with one space between words and a line feed at the
end. Null and empty texts are a line feed alone. With nothing to learn from, every bit
costs one bit. An empty table gives an empty result. Columns of any name are kept, but for
those that scoring adds.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor.llm.storage import stored
from kontor.llm.workers import send_package

LONGEST = 6  # bytes of the longest context
SHARED = 3  # bytes of context that all runs of a bucket's contexts share; shorter contexts come from the common table
GATES = (LONGEST + 1) ** 2  # by the bytes since the word began, and by the longest context seen
BATCH_BYTES = 2 << 20
LEVELS = 33  # steps of a prediction in the refining table
FIRST_WEIGHT = 0.3
LEARNING_RATE = 2.0
EVENTS = 4096  # bits between two updates of the weights
PIECE = 1 << 16  # runs whose bits are predicted at a time
HELD_KEYS = 1 << 21  # distinct runs that a task gathers before it hands them over
BUCKET_KEYS = 1 << 18  # distinct runs in a bucket, on average
CHUNK_CHARS = 32 << 20  # text scored together, on average
LOT_CHUNKS = 256  # chunks whose runs are priced together
MIX = 0x9E3779B1  # spreads contexts over buckets; a context times this stays below 2**56


def canonical(text: str | None) -> bytes:
    """The text whose probability is taken. Bytes know only A-Z as upper case, and only ASCII white space."""
    return b" ".join((text or "").encode("utf-8", "replace").lower().split()) + b"\n"


def byte_runs(texts):
    """(rows, keys) of slices of the texts: each byte with the bytes before it as one number, and its text's row."""
    import numpy as np

    pad, held, size = b"\n" * LONGEST, [], 0

    def joined():
        data = b"".join([bytes(7), *[piece for _, piece in held]])
        # the eight bytes that end at each byte, read as one number
        keys = np.ndarray(len(data) - 7, ">u8", data, strides=(1,)).astype(np.uint64)
        keys &= np.uint64((1 << 8 * (len(pad) + 1)) - 1)
        lengths = np.array([len(piece) for _, piece in held])
        own = np.ones(len(keys), bool)
        starts = np.cumsum(lengths) - lengths - 1
        for i in range(1, len(pad) + 1):
            own[starts + i] = False
        return np.repeat([row for row, _ in held], lengths - len(pad)), keys[own]

    for row, text in enumerate(texts):
        raw = pad + canonical(text)
        for start in range(len(pad), len(raw), BATCH_BYTES):
            held.append((row, raw[start - len(pad) : start + BATCH_BYTES]))
            size += len(held[-1][1])
            if size >= BATCH_BYTES:
                yield joined()
                held, size = [], 0
    if held:
        yield joined()


def distinct(keys):
    """The distinct keys in order. Sorting them takes a small part of the time that ``np.unique`` needs."""
    import numpy as np

    keys = np.sort(keys)
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def merged(held):
    """One (keys, times) from several: distinct keys in order, their times added up."""
    import numpy as np

    keys, times = (np.concatenate(parts) for parts in zip(*held))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(times[order], first) if len(keys) else times


def counted_keys(batches):
    """(keys, times): the distinct keys of the texts in data frames, and how often each occurs.

    A key may come again after more than half of ``HELD_KEYS`` others.
    """
    import numpy as np

    held = []
    for batch in batches:
        for _, keys in byte_runs(batch["text"]):
            held.append(np.unique(keys, return_counts=True))
            if sum(len(keys) for keys, _ in held) > HELD_KEYS:
                held = [merged(held)]
                if len(held[0][0]) > HELD_KEYS // 2:
                    yield held.pop()
    if held:
        yield merged(held)


def squash(x):
    import numpy as np

    return 1 / (1 + np.exp(-x))


def level(x):
    """Where a prediction lies in the refining table."""
    import numpy as np

    return (np.clip(x, -7.99, 7.99) + 8) * ((LEVELS - 1) / 16)


class Counts:
    """How often each byte followed the contexts of one length."""

    def __init__(self, size: int, keys, times):
        import numpy as np

        self.mask = np.uint64((1 << 8 * (size + 1)) - 1)
        self.keys, times = merged([(keys & self.mask, times)])
        self.before = np.concatenate([[0], np.cumsum(times)])

    def bits(self, keys):
        """For each bit of each key's last byte, in order: how often a zero and a one stood there."""
        import numpy as np

        upto = lambda key: self.before[np.searchsorted(self.keys, key)]
        low = keys & self.mask & ~np.uint64(255)
        at_low, at_high = upto(low), upto(low + np.uint64(256))
        for bit in range(7, -1, -1):
            middle = low + np.uint64(1 << bit)
            at_middle = upto(middle)
            yield at_middle - at_low, at_high - at_middle
            one = (keys >> np.uint64(bit)) & np.uint64(1) == 1
            low = np.where(one, middle, low)
            at_low, at_high = np.where(one, at_middle, at_low), np.where(one, at_high, at_middle)


def all_counts(common, keys, times) -> list[Counts]:
    """Counts of every context length, from the common table and a bucket's runs."""
    return [Counts(n, *(common if n < SHARED else (keys, times))) for n in range(1, LONGEST + 1)]


def predictions(counts: list[Counts], keys, own: int = 0):
    """For each bit of the keys' last bytes: each context's prediction, the set of weights, the byte so far, the bit.

    ``own`` is taken off the counts of what really followed.
    """
    import numpy as np

    u = np.uint64
    place, in_word = np.zeros(len(keys), np.int64), np.ones(len(keys), bool)
    for i in range(1, LONGEST + 1):
        before = (keys >> u(8 * i)) & u(255)
        in_word &= (before != 32) & (before != 10)
        place += in_word
    for bit, found in enumerate(zip(*[c.bits(keys) for c in counts])):
        outcome = ((keys >> u(7 - bit)) & u(1)).astype(np.int64)
        so_far = (((keys & u(255)) | u(256)) >> u(8 - bit)).astype(np.int64)
        zeros = np.stack([np.maximum(z - own * (outcome == 0), 0) for z, _ in found])
        ones = np.stack([np.maximum(o - own * (outcome == 1), 0) for _, o in found])
        longest = (zeros + ones > 0).sum(axis=0)
        yield np.log((ones + 0.2) / (zeros + 0.2)), place * (LONGEST + 1) + longest, so_far, outcome


def learned_weights(counts: list[Counts], keys, times):
    """(weights, events): the weights of each set, learned online from the keys, and how many bits each set saw."""
    import numpy as np

    weights, events = np.full((GATES, LONGEST), FIRST_WEIGHT), np.zeros(GATES)
    mixed = np.argsort(keys * np.uint64(0x9E3779B97F4A7C15))  # a mixed order, the same in every run
    for start in range(0, len(keys), PIECE):
        part = mixed[start : start + PIECE]
        for x, gate, _, outcome in predictions(counts, keys[part], own=1):
            for first in range(0, len(part), EVENTS):
                some = slice(first, first + EVENTS)
                g, n = gate[some], times[part][some]
                error = (outcome[some] - squash((weights[g].T * x[:, some]).sum(axis=0))) * n
                seen = np.bincount(g, n, GATES)
                step = np.stack([np.bincount(g, error * row, GATES) for row in x[:, some]], axis=1)
                weights += LEARNING_RATE * step / np.maximum(seen, EVENTS / 16)[:, None] / (1 + (x[:, some] ** 2).mean())
                events += seen
    return weights, events


def outcomes(counts: list[Counts], weights, keys, times):
    """What followed each prediction: array of the byte so far, the prediction's level, and the bit."""
    import numpy as np

    seen = np.zeros((256, LEVELS, 2))
    for start in range(0, len(keys), PIECE):
        part = slice(start, start + PIECE)
        for x, gate, so_far, outcome in predictions(counts, keys[part], own=1):
            near = np.rint(level((weights[gate].T * x).sum(axis=0))).astype(np.int64)
            np.add.at(seen, (so_far, near, outcome), times[part])
    return seen


def refined(seen):
    """Share of ones after each prediction, by the byte's bits so far."""
    import numpy as np

    return (seen[:, :, 1] + 8 * squash(np.linspace(-8, 8, LEVELS))) / (seen.sum(axis=2) + 8)


def costs(counts: list[Counts], weights, table, keys):
    """Bits that the last byte of each key costs."""
    import numpy as np

    total = np.zeros(len(keys))
    for start in range(0, len(keys), PIECE):
        part = slice(start, start + PIECE)
        for x, gate, so_far, outcome in predictions(counts, keys[part]):
            mixed = (weights[gate].T * x).sum(axis=0)
            place = level(mixed)
            below = place.astype(np.int64)
            share = place - below
            p = (squash(mixed) + table[so_far, below] * (1 - share) + table[so_far, below + 1] * share) / 2
            p = np.clip(p, 1e-6, 1 - 1e-6)
            total[part] -= np.log2(np.where(outcome == 1, p, 1 - p))
    return total


class LanguageModel(NamedTuple):
    """A fitted model."""

    runs: DataFrame  # key, times, and the bucket that holds them
    buckets: int
    common: tuple  # keys and times of the shorter contexts
    weights: object
    refined: object


def _bucket(key: Column, buckets: int) -> Column:
    shared = F.shiftright(key, 8).bitwiseAND(F.lit((1 << 8 * SHARED) - 1))
    return F.shiftrightunsigned(shared * F.lit(MIX), 32).__mod__(F.lit(buckets)).cast("int")


def _spread(df: DataFrame, groups: int, *key: str) -> DataFrame:
    """The groups in tasks of their own: they are small, but take long to compute, so Spark must not join them by size."""
    return df.repartition(min(2 * groups, 20_000), *key)


def _keys_and_times(rows):
    import numpy as np

    return rows["key"].to_numpy().astype(np.uint64), rows["times"].to_numpy().astype(np.int64)


def _added_up(runs: DataFrame, buckets: int, study):
    """Sums over all buckets of the array that ``study(keys, times)`` returns for one, by its flat places."""

    def run(rows):
        import numpy as np
        import pandas as pd

        found = study(*_keys_and_times(rows)).ravel()
        places = np.flatnonzero(found)
        return pd.DataFrame({"place": places, "value": found[places]})

    parts = _spread(runs, buckets, "bucket").groupBy("bucket").applyInPandas(run, "place int, value double")
    # whole numbers add up alike in any order, so reruns agree
    return parts.groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,6)")).cast("double").alias("value")).toPandas()


def fit(texts: DataFrame, text: str = "text") -> LanguageModel:
    """Learn from every row of ``texts``."""
    import numpy as np

    send_package(texts.sparkSession)

    def count(batches):
        import pandas as pd

        for keys, times in counted_keys(batches):
            yield pd.DataFrame({"key": keys.astype(np.int64), "times": times})

    found = texts.select(F.col(text).alias("text")).mapInPandas(count, "key long, times long")
    runs = stored(found.groupBy("key").agg(F.sum("times").alias("times")), "byte-runs")
    buckets = max(1, -(-runs.count() // BUCKET_KEYS))
    runs = runs.withColumn("bucket", _bucket(F.col("key"), buckets))
    short = F.col("key").bitwiseAND(F.lit((1 << 8 * SHARED) - 1)).alias("key")
    common = _keys_and_times(runs.groupBy(short).agg(F.sum("times").alias("times")).toPandas())

    def weigh(keys, times):
        weights, events = learned_weights(all_counts(common, keys, times), keys, times)
        return np.concatenate([weights * events[:, None], events[:, None]], axis=1)

    sums = np.zeros(GATES * (LONGEST + 1))
    weighed = _added_up(runs, buckets, weigh)
    sums[weighed["place"]] = weighed["value"]
    sums = sums.reshape(GATES, LONGEST + 1)
    weights = np.where(sums[:, -1:] > 0, sums[:, :-1] / np.maximum(sums[:, -1:], 1), FIRST_WEIGHT)

    seen = np.zeros(256 * LEVELS * 2)
    followed = _added_up(runs, buckets, lambda keys, times: outcomes(all_counts(common, keys, times), weights, keys, times))
    seen[followed["place"]] = followed["value"]
    return LanguageModel(runs, buckets, common, weights, refined(seen.reshape(256, LEVELS, 2)))


def packed(keys) -> bytes:
    """Sorted keys as compressed bytes, first all highest bytes, which hardly differ."""
    import pyarrow as pa

    return pa.compress(keys.view("u1").reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, size: int):
    import numpy as np
    import pyarrow as pa

    planes = np.frombuffer(pa.decompress(data, 8 * size, codec="zstd"), "u1").reshape(8, size)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def score(df: DataFrame, model: LanguageModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add ``into``, the model's log10 probability of the whole text, and ``bits_per_byte``."""
    import numpy as np

    send_package(df.sparkSession)
    _, buckets, common, weights, table = model
    names = [c for c in df.columns if c not in (into, "bits_per_byte")]
    rows = df.select(*[F.col(f"`{c}`").alias(f"c{n}") for n, c in enumerate(names)], F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.md5("text"))
    chunks = (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // CHUNK_CHARS + 1
    # drawn once and stored, so copies of a text are spread and a repeated task finds the same chunks
    texts = stored(rows.select(F.floor(F.rand(1) * chunks).cast("int").alias("chunk"), "digest", "text"), "scored-texts")
    lots = chunks // LOT_CHUNKS + 1

    def distinct_runs(texts):
        import pandas as pd

        keys = distinct(np.concatenate([distinct(keys) for _, keys in byte_runs(texts["text"])]))
        bucket = (((keys >> np.uint64(8)) & np.uint64((1 << 8 * SHARED) - 1)) * np.uint64(MIX) >> np.uint64(32)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        parts = np.split(keys[order], np.flatnonzero(np.diff(bucket[order])) + 1)
        found = bucket[order][np.cumsum([0] + [len(part) for part in parts[:-1]])]
        chunk = int(texts["chunk"].iloc[0])
        return pd.DataFrame({
            "chunk": chunk, "lot": chunk % lots, "bucket": found.astype(np.int32), "size": [len(part) for part in parts], "keys": [packed(part) for part in parts]
        })

    def price(learned, wanted):
        held = [unpacked(*row) for row in zip(wanted["keys"], wanted["size"])]
        if held:
            keys = distinct(np.concatenate(held))
            bits = costs(all_counts(common, *_keys_and_times(learned)), weights, table, keys).astype(np.float16)
            wanted["bits"] = [bits[np.searchsorted(keys, part)].tobytes() for part in held]
        return wanted[["chunk", "size", "keys", "bits"]] if held else wanted[["chunk", "size", "keys"]].assign(bits=b"")

    def add_up(texts, prices):
        import pandas as pd

        keys = np.concatenate([unpacked(*row) for row in zip(prices["keys"], prices["size"])])
        order = np.argsort(keys)
        keys, bits = keys[order], np.frombuffer(b"".join(prices["bits"]), np.float16)[order].astype(np.float64)
        total, size = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for row, found in byte_runs(texts["text"]):
            size += np.bincount(row, minlength=len(texts))
            order = np.argsort(found)  # neighbours are found in the same part of the memory
            total += np.bincount(row[order], bits[np.searchsorted(keys, found[order])], len(texts))
        return pd.DataFrame({"digest": texts["digest"], "bits": total, "bytes": size})

    texts = _spread(texts, chunks, "chunk")
    wanted = texts.groupBy("chunk").applyInPandas(distinct_runs, "chunk int, lot int, bucket int, size long, keys binary")
    learned = model.runs.withColumn("lot", F.explode(F.sequence(F.lit(0), F.lit(lots - 1))))
    learned, wanted = (_spread(side, buckets * lots, "bucket", "lot").groupBy("bucket", "lot") for side in (learned, wanted))
    priced = learned.cogroup(wanted).applyInPandas(
        price, "chunk int, size long, keys binary, bits binary"
    )
    scored = texts.groupBy("chunk").cogroup(_spread(priced, chunks, "chunk").groupBy("chunk")).applyInPandas(add_up, "digest string, bits double, bytes long")
    once = scored.groupBy("digest").agg(F.max("bits").alias("bits"), F.max("bytes").alias("bytes"))
    return rows.join(once, "digest").select(
        *[F.col(f"c{n}").alias(c) for n, c in enumerate(names)],
        (F.col("bits") * F.lit(-float(np.log10(2)))).alias(into),
        (F.col("bits") / F.col("bytes")).alias("bits_per_byte"),
    )
