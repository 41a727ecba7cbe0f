"""Hashes of words and word shingles of many texts at once, inside tasks."""

from __future__ import annotations

from itertools import chain

SHINGLE = 5
ROWS_AT_ONCE = 500  # texts whose words are held in a worker at a time


def slices(batches):
    """The rows of data frames, a few at a time."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.iloc[start : start + ROWS_AT_ONCE]


def word_hashes(texts: list[list[str]]):
    """64-bit hashes of all words, one text after the other, and the number of words of each text.

    Python's own hash is the same in all workers, since Spark starts them with one hash seed.
    """
    import numpy as np

    lengths = np.array([len(words) for words in texts], np.int64)
    hashes = np.fromiter(map(hash, chain.from_iterable(texts)), np.int64, int(lengths.sum()))
    return mixed(hashes.view(np.uint64)), lengths


def mixed(x):
    """Spread 64-bit numbers over all bits."""
    import numpy as np

    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(texts, size: int = SHINGLE) -> list:
    """The distinct shingle hashes of each text: runs of ``size`` lower-case words, or all words if there are fewer."""
    import numpy as np

    hashes, lengths = word_hashes([text.lower().split() for text in texts])
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    ends, found = np.cumsum(lengths), []
    runs = np.zeros(len(hashes), np.uint64)
    for i in range(size):
        runs = mixed(runs + padded[i : i + len(hashes)])
    for end, n in zip(ends, lengths):
        if n >= size:
            found.append(np.unique(runs[end - n : end - size + 1]))
        else:
            whole = np.zeros(1, np.uint64)
            for h in hashes[end - n : end]:
                whole = mixed(whole + h)
            found.append(whole[: min(n, 1)])
    return found
