"""Removing lines that occur elsewhere, also with small differences.

A line is normalised to its lower-case words with every number as 0. Equal
normal forms are repeats. Different ones get ``KEYS`` keys, each the hash of ``DRAWN``
word pairs that are drawn by an order of its own, so that lines with mostly the same
pairs are likely to draw the same ones for some key. Lines that share a key meet. Those
whose 64-bit SimHashes of all pairs are far apart are unrelated; the others are linked if
their edit similarity is high enough. Of every connected group of lines the occurrence with
the smallest document key and line number stays, and all others are removed.

What is found grows with the texts, so it is joined to them by sorting and never broadcast.

Lines of fewer than ``MIN_WORDS`` words, which is what text without spaces looks like, are removed if an equal one
stands elsewhere, and stay if the other one differs. With fewer than ``MIN_LETTERS`` characters too, they carry too
little to be called repeats and stay. Null and empty texts stay as they are. A text whose lines are all removed
becomes empty. The key must be unique and not null; other columns are kept.
"""

from __future__ import annotations

import re
from itertools import product
from math import inf
from os.path import commonprefix

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.llm.buckets import by_meeting, comparable, meetings, of_one_size, whole_meetings
from kontor.llm.components import connected_groups
from kontor.llm.hashed_words import ROWS_AT_ONCE, mixed, word_hashes
from kontor.llm.storage import stored
from kontor.llm.workers import send_package

MIN_WORDS = 4
MIN_LETTERS = 10
KEYS = 10
DRAWN = 3
RADIUS = 22  # SimHashes of unrelated lines differ in about 32 bits
SIMILARITY = 0.8
LARGE = 16  # lines of a group above which distances to others are followed to their end, to spare other comparisons
KEY_COLUMNS = [f"key{n}" for n in range(KEYS)]
NUMBER = re.compile(r"\d+")
JUMPS = sorted(product(range(7), repeat=2), key=sum)[1:]  # words skipped in each of two lines where they differ


def normal_words(line: str) -> list[str]:
    """Lower-case words of a line; every number is 0."""
    return NUMBER.sub("0", line.lower()).split()


def _hashed_lines(texts) -> tuple:
    """(row, line number, hash, SimHash, keys) of each line that is long enough; the SimHash of few words is 0."""
    import numpy as np

    rows, numbers, found = [], [], []
    for row, text in enumerate(texts):
        for number, line in enumerate(NUMBER.sub("0", text.lower()).split("\n")):
            words = line.split()
            if len(words) >= MIN_WORDS or sum(map(len, words)) >= MIN_LETTERS:
                rows.append(row)
                numbers.append(number)
                found.append(words)
    hashes, lengths = word_hashes(found)
    if not len(lengths):
        return rows, numbers, [], [], [[]] * KEYS
    starts = np.cumsum(lengths) - lengths
    # pairs of neighbouring words vote; single words would be mostly the same frequent ones
    pairs = mixed(hashes[:-1] + hashes[1:] * np.uint64(0xD6E8FEB86659FD93))
    place = (np.arange(len(hashes)) - np.repeat(starts, lengths)).astype(np.uint64)
    whole = mixed(np.add.reduceat(mixed(hashes + place * np.uint64(0xD6E8FEB86659FD93)), starts))
    prints, u = np.zeros(len(lengths), np.uint64), np.uint64
    # Several bits are counted in one number, each in a part of it that holds the longest line's votes.
    width = next(w for w in (8, 16, 32) if int(lengths.max()) < 1 << w)
    places = range(0, 64, width)
    for bit in range(width):
        ones = _sums((pairs >> u(bit)) & u(sum(1 << p for p in places)), starts, lengths - 1)
        for place in places:
            votes = (ones >> u(place)) & u((1 << width) - 1)
            prints |= (2 * votes > (lengths - 1).astype(u)).astype(u) << u(place + bit)
    prints[lengths < MIN_WORDS] = 0
    return rows, numbers, whole.view(np.int64), prints.view(np.int64), _drawn_keys(pairs, starts)


def _drawn_keys(pairs, starts) -> list:
    """``KEYS`` 32-bit keys of each line, from the hashes of its word pairs."""
    import numpy as np

    keys, u = [], np.uint64
    for n in range(KEYS):
        key = np.zeros(len(starts), u)
        for i in range(n * DRAWN, (n + 1) * DRAWN):
            order = np.append(pairs * (mixed(np.array([i + 1], u)) | u(1)), u(0))
            order[np.append(starts[1:], len(order)) - 1] = u(2**64 - 1)  # these are no pairs of one line
            key = mixed(key + np.minimum.reduceat(order, starts))
        keys.append((key >> u(32)).astype(np.uint32).view(np.int32))
    return keys


def _sums(values, starts, lengths):
    """Sums of ``lengths`` values from each start on."""
    import numpy as np

    upto = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return upto[starts + lengths] - upto[starts]


def _sharing_keys(distinct: DataFrame) -> DataFrame:
    """bucket, id of the lines (columns id, print and the keys) that share keys with a line they may be near to.

    Of two lines that share a key by chance, the smallest and the largest hash of the
    bucket tell so while it is counted, and they are never gathered.
    """
    keys = F.array(*[F.xxhash64(F.lit(n), F.col(name)) for n, name in enumerate(KEY_COLUMNS)])
    members = distinct.filter("print <> 0").select("id", "print", F.explode(keys).alias("bucket"))
    counted = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("print").alias("low"), F.max("print").alias("high"))
    apart = F.bit_count(F.col("low").bitwiseXOR(F.col("high")))
    shared = stored(counted.filter((F.col("n") > 2) | ((F.col("n") == 2) & (apart <= RADIUS))).select("bucket"), "shared-keys")
    return members.select("bucket", "id").join(shared.hint("merge"), "bucket", "left_semi")


def _near_hashes(batches):
    """Rows of meetings with a partner within the radius."""
    import numpy as np

    for rows, starts, sizes in whole_meetings(batches):
        prints, chunk, keep = rows["print"].to_numpy(), rows["chunk"].to_numpy(), np.zeros(len(rows), bool)
        for at in of_one_size(starts, sizes):
            near = comparable(chunk[at]) & _within_radius(prints[at])
            keep[at] = near.any(axis=1) | near.any(axis=2)
        yield rows.loc[keep, ["bucket", "meeting", "chunk", "id", "print", "doc", "line"]]


def _within_radius(prints):
    """Which hashes of each meeting differ in few bits."""
    import numpy as np

    prints = prints.view(np.uint64)
    return np.bitwise_count(prints[:, :, None] ^ prints[:, None, :]) <= RADIUS


def edit_distance(a: str, b: str, most: float = inf) -> int:
    """Levenshtein distance, a column of the table at a time as the bits of a number.

    Common beginnings and ends are cut off first. The distance is followed down the diagonal that ends at the last
    characters: it never falls there, so a distance above ``most``, for which any number above it may be given, shows early.
    """
    begin = len(commonprefix([a, b]))
    a, b = a[begin:][::-1], b[begin:][::-1]
    end = len(commonprefix([a, b]))
    b, a = sorted((a[end:], b[end:]), key=len)
    at: dict[str, int] = {}
    for i, c in enumerate(a):
        at[c] = at.get(c, 0) | 1 << i
    distance = len(a) - len(b)
    full, here = (1 << len(a)) - 1, 1 << distance
    up, down = full, 0
    for c in b:
        match = at.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        if not diagonal & here:
            distance += 1
            if distance > most:
                return distance
        here <<= 1
        right_up, right_down = (down | ~(diagonal | up) & full) << 1 | 1, (up & diagonal) << 1
        up, down = (right_down | ~(diagonal | right_up)) & full, right_up & diagonal & full
    return distance


def aligned_distance(a: str, b: str, most: float = inf) -> float:
    """Edits that turn ``a`` into ``b`` along their words; the edit distance is never above it.

    Where the words differ, the shortest jump to two equal ones is taken. Infinite if there is none or ``most`` is passed.
    """
    a, b = a.split(), b.split()
    i = j = edits = 0
    while i < len(a) and j < len(b):
        if a[i] == b[j]:
            i, j = i + 1, j + 1
            continue
        jump = next(((x, y) for x, y in JUMPS if a[i + x : i + x + 2] == b[j + y : j + y + 2]), None)
        if jump is None:
            return inf
        edits += max(_size(a[i : i + jump[0]]), _size(b[j : j + jump[1]]))
        if edits > most:
            return inf
        i, j = i + jump[0], j + jump[1]
    return edits + max(_size(a[i:]), _size(b[j:]))


def _size(words: list[str]) -> int:
    """Characters of words with a space after each."""
    return sum(map(len, words)) + len(words)


def likely_distance(a: str, b: str, most: float, stop: float) -> float:
    """At most ``most`` if the edit distance of two normal lines is, and never below it then; else above ``most`` and never above it.

    An alignment of the words mostly shows it. A distance is followed up to ``stop``, which is not below ``most``.
    """
    aligned = aligned_distance(a, b, most)
    return aligned if aligned <= most else edit_distance(a, b, stop)


def _similar_lines(batches, similarity: float):
    """Edges (a, b) that connect the lines of a meeting as their edit similarity does."""
    import numpy as np
    import pandas as pd

    for rows, starts, sizes in whole_meetings(batches):
        ids, prints, chunk = (rows[c].to_numpy() for c in ("id", "print", "chunk"))
        edges = []
        for start, size in zip(starts, sizes):
            own = slice(start, start + size)
            near = (comparable(chunk[None, own]) & _within_radius(prints[None, own]))[0]
            near |= near.T
            lines = [" ".join(normal_words(x)) for x in rows["text"].iloc[own]]
            lengths, left = np.array([len(x) for x in lines]), np.ones(size, bool)
            while left.any():
                reached = [int(left.argmax())]
                left[reached[0]] = False
                # Bounds on the distances to the first line reached: the reached ones lie within, the others apart.
                # By the triangle inequality, a large group then needs few comparisons with each line outside it.
                within, apart = {reached[0]: 0}, np.zeros(size)
                for i in reached:  # grows while it is read
                    most = (1 - similarity) * np.maximum(lengths, lengths[i])
                    possible = near[i] & left & (abs(lengths - lengths[i]) <= most) & (apart - within[i] <= most)
                    for j in map(int, np.flatnonzero(possible)):
                        distance = likely_distance(lines[i], lines[j], most[j], inf if len(reached) > LARGE else most[j])
                        if distance <= most[j]:
                            left[j] = False
                            reached.append(j)
                            within[j] = within[i] + distance
                            edges.append((ids[start + i], ids[start + j]))
                        else:
                            apart[j] = max(apart[j], distance - within[i])
        yield pd.DataFrame(edges, columns=["a", "b"]).astype("int64")


def repeated_lines(df: DataFrame, key: str, text: str, similarity: float) -> DataFrame:
    """doc, line, removed: every line that is long enough, and whether another one stands for it."""
    send_package(df.sparkSession)

    columns = {"doc": "long", "line": "int", "id": "long", "print": "long", **{name: "int" for name in KEY_COLUMNS}, "again": "boolean"}

    def hashed(batches):
        import pandas as pd
        import pyarrow as pa

        kinds = pa.schema([(name, {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}[kind]) for name, kind in columns.items()])
        for batch in (b.slice(i, ROWS_AT_ONCE).to_pandas() for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
            rows, numbers, hashes, prints, keys = _hashed_lines(batch["text"])
            found = pd.DataFrame({"doc": batch["doc"].to_numpy()[rows] if rows else [], "line": numbers, "id": hashes, "print": prints, **dict(zip(KEY_COLUMNS, keys))})
            yield pa.RecordBatch.from_pandas(found.assign(again=found.duplicated(["doc", "id"])), kinds, preserve_index=False)

    texts = df.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).filter("text <> ''")
    lines = stored(texts.mapInArrow(hashed, ", ".join(map(" ".join, columns.items()))), "lines")
    # A text counts once for each of its lines, so the smallest document names one line.
    first = F.min("doc").alias("doc"), F.min_by("line", "doc").alias("line")
    firsts = lines.filter("not again").groupBy("id").agg(*first, *[F.min(c).alias(c) for c in ("print", *KEY_COLUMNS)], F.count(F.lit(1)).alias("n"))
    distinct = stored(firsts, "distinct-lines")
    meeting = meetings(_sharing_keys(distinct))
    placed = distinct.select("id", "print", "doc", "line")
    kept = "bucket long, meeting long, chunk long, id long, print long, doc long, line int"
    near = stored(by_meeting(meeting.join(placed, "id")).mapInPandas(_near_hashes, kept), "near-lines")
    wanted = near.groupBy("doc").agg(F.collect_set("line").alias("wanted"))
    parts = texts.join(wanted.hint("merge"), "doc").select("doc", "wanted", F.split("text", "\n").alias("parts"))
    chosen = F.transform("wanted", lambda line: F.struct(line.alias("line"), F.get("parts", line).alias("text")))
    words = parts.select("doc", F.inline(chosen))
    edges = by_meeting(near.join(words, ["doc", "line"])).mapInPandas(lambda b: _similar_lines(b, similarity), "a long, b long")

    groups = connected_groups(edges)
    first = F.struct("doc", "line")
    grouped = distinct.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("first", first)
    leaders = grouped.filter("group is not null").groupBy("group").agg(F.min("first").alias("leader"))
    repeats = (
        grouped.filter("n > 1 or group is not null")
        .join(leaders, "group", "left")
        .select("id", F.coalesce("leader", "first").alias("leader"))
    )
    removed = F.col("again") | F.coalesce(F.col("leader") != first, F.lit(False))
    return lines.join(repeats, "id", "left").select("doc", "line", removed.alias("removed"))


def remove_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``df`` with repeated lines removed from ``text``, and ``removed_lines``: how many were."""
    removed = repeated_lines(df, key, text, similarity).filter("removed")
    # The line numbers of a text in one array; where[i] tells whether line i goes, without a search.
    numbers = removed.groupBy(F.col("doc").alias("_doc")).agg(F.sort_array(F.collect_list("line")).alias("_gone"))
    # columns are taken from their table, so that any other names may occur in ``df``
    joined = df.join(numbers.hint("merge"), df[key].cast("long") == numbers["_doc"], "left")
    gone = numbers["_gone"]
    kept = F.when(gone.isNull(), df[text]).otherwise(F.concat_ws("\n", _without(F.split(df[text], "\n"), gone)))
    columns = [kept.alias(c) if c == text else df[f"`{c}`"] for c in df.columns]
    return joined.select(*columns, F.coalesce(F.size(gone), F.lit(0)).alias("removed_lines"))


def _without(lines, gone):
    """``lines`` without those at the sorted places ``gone``: the runs between them, put together."""
    ends = F.concat(gone, F.array(F.size(lines)))
    runs = F.transform(ends, lambda end, i: F.slice(lines, F.when(i == 0, 1).otherwise(F.get(gone, i - 1) + 2), end - F.when(i == 0, 0).otherwise(F.get(gone, i - 1) + 1)))
    return F.flatten(runs)
