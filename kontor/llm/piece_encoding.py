"""Encoding text into the ids of a piece vocabulary by a prefix table, and decoding it.

The vocabulary is a model file whose pieces were joined from characters, the cheapest pair first
and the leftmost of equal ones. Such an encoding has two properties. Every prefix of a
text has exactly one last token. And tokens stand next to each other exactly if no
merge crosses the boundary between the two while they grow. So the table of last tokens is
filled from left to right: an automaton names the pieces that end at a position, and the one
that is compatible with the last token before it is stored. The ids follow from the
table, read backwards. Time and memory grow in proportion to the length of the text.

If no piece goes on past a space, each run of spaces with its word is encoded on its own; so is
each side of a line feed that no piece holds. A worker remembers the words that it has met.

Null and empty texts have no ids, and null or empty ids an empty text. Repeated rows are encoded each, and
an empty table stays empty. Other columns are kept; one named like the new column is replaced.
"""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import groupby
from math import inf

from pyspark.sql import DataFrame

from kontor.llm.bpe import _with_column as with_column
from kontor.llm.workers import send_package

SPACE = "▁"
CACHED_WORDS = 500_000  # words whose ids a worker remembers
LONGEST_CACHED = 64  # characters
JOINED, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6  # kinds of pieces
BYTE_PAIR_MODEL = 2
NO_PIECE = -1  # a character that no piece holds


def _number(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        at += 1
        value |= (byte & 127) << shift
        shift += 7
        if byte < 128:
            return value, at


def fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Number and value of every field of a Protocol Buffers message."""
    at = 0
    while at < len(message):
        key, at = _number(message, at)
        kind = key & 7
        if kind == 0:
            value, at = _number(message, at)
        elif kind == 2:
            size, at = _number(message, at)
            value, at = message[at : at + size], at + size
        else:
            size, form = {1: (8, "<d"), 5: (4, "<f")}[kind]
            value, at = struct.unpack(form, message[at : at + size])[0], at + size
        yield key >> 3, value


class PieceCoder:
    """Encoder and decoder of one model file.

    Raises ValueError for models whose encoding depends on more than their merges: other kinds of
    models and pieces, text normalisation, or no byte pieces for unknown characters.
    """

    def __init__(self, model: bytes):
        parts = list(fields(model))
        pieces = [{1: b"", 2: 0.0, 3: JOINED} | dict(fields(value)) for number, value in parts if number == 1]
        trainer, normalizer = (dict(fields(next((v for n, v in parts if n == number), b""))) for number in (2, 3))
        self.strings = [p[1].decode() for p in pieces]
        self.kinds = [p[3] for p in pieces]
        self.ids = {s: i for i, (s, kind) in enumerate(zip(self.strings, self.kinds)) if kind == JOINED}
        self.cost = [-p[2] for p in pieces]
        self.bytes = {int(s[3:5], 16): i for i, s in enumerate(self.strings) if self.kinds[i] == BYTE}
        self.controls = {i for i, kind in enumerate(self.kinds) if kind == CONTROL}
        self.prefixed = bool(normalizer.get(3, 1))  # a space is put before the text
        self.unknown = trainer.get(44, " ⁇ ".encode())
        if (
            trainer.get(3) != BYTE_PAIR_MODEL
            or {*self.kinds} - {JOINED, UNKNOWN, CONTROL, BYTE}
            or len(self.bytes) < 256
            or normalizer.get(2)
            or normalizer.get(4, 1)
            or not normalizer.get(5, 1)
            or not {c for s in self.ids for c in s} <= {*self.ids}
        ):
            raise ValueError("the model's encoding depends on more than its merges")

        self.lengths = [len(s) for s in self.strings]
        self.fits: dict[int, bool] = {}
        crossing = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        word = f"{SPACE}*[^{SPACE}]+|{SPACE}+" if "\n" in self.ids else f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+"
        self.chunk = re.compile(".+" if crossing else word, re.DOTALL)
        self.words = _Words(self)
        self.text_of = [self._bytes_of(i) for i in range(len(pieces))]

    @cached_property
    def automaton(self):
        """Names the pieces that end at each character of a text, the longest first."""
        import ahocorasick

        # for each piece the parts that held its first and its last character while it grew
        self.first_parts: dict[int, tuple[int, ...]] = {}
        self.last_parts: dict[int, tuple[int, ...]] = {}
        automaton = ahocorasick.Automaton()
        for piece in sorted(self.ids, key=len):
            i, halves = self.ids[piece], self._halves(piece)
            if len(piece) > 1 and halves is None:
                continue  # other merges always come first
            self.first_parts[i] = (*(self.first_parts[halves[0]] if halves else ()), i)
            self.last_parts[i] = (*(self.last_parts[halves[1]] if halves else ()), i)
            automaton.add_word(piece, i)
        automaton.make_automaton()
        return automaton

    def _halves(self, piece: str) -> tuple[int, int] | None:
        """The two pieces of the last merge that makes ``piece`` from its characters."""
        symbols = list(piece)
        while len(symbols) > 2:
            joined = [self.cost[self.ids[a + b]] if a + b in self.ids else inf for a, b in zip(symbols, symbols[1:])]
            cheapest = min(joined)
            if cheapest == inf:
                return None
            at = joined.index(cheapest)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return (self.ids[symbols[0]], self.ids[symbols[1]]) if len(symbols) == 2 else None

    def compatible(self, left: int, right: int) -> bool:
        """Whether no merge crosses the boundary between two tokens while they grow side by side."""
        lasts, firsts = self.last_parts[left], self.first_parts[right]
        i = j = 0
        while True:
            grown_left = self.cost[lasts[i + 1]] if i + 1 < len(lasts) else inf
            grown_right = self.cost[firsts[j + 1]] if j + 1 < len(firsts) else inf
            across = self.ids.get(self.strings[lasts[i]] + self.strings[firsts[j]])
            # of equally cheap merges the leftmost is done first
            if across is not None and self.cost[across] < grown_left and self.cost[across] <= grown_right:
                return False
            if grown_left == grown_right == inf:
                return True
            if grown_left <= grown_right:
                i += 1
            else:
                j += 1

    def tokens(self, text: str) -> array:
        """Ids of a text in which spaces are written as the vocabulary writes them."""
        last = [NO_PIECE] * len(text)  # the last token of each prefix
        fits, lengths, filled = self.fits, self.lengths, -1
        for end, piece in self.automaton.iter(text):
            if end == filled:
                continue
            start = end - lengths[piece]
            if start >= 0 and (before := last[start]) != NO_PIECE:
                fit = fits.get(pair := before << 32 | piece)
                if fit is None:
                    if len(fits) >= 2 * CACHED_WORDS:
                        fits.clear()
                    fit = fits[pair] = self.compatible(before, piece)
                if not fit:
                    continue
            last[end], filled = piece, end
        found, end = [], len(text) - 1
        while end >= 0:
            if last[end] == NO_PIECE:
                found.extend(self.bytes[b] for b in reversed(text[end].encode("utf-8", "replace")))
                end -= 1
            else:
                found.append(last[end])
                end -= lengths[last[end]]
        found.reverse()
        return array("i", found)

    def encode(self, text: str | None) -> array:
        ids = array("i")
        if text:
            chunks = self.chunk.findall((SPACE if self.prefixed else "") + text.replace(" ", SPACE))
            ids.frombytes(b"".join(map(self.words.__getitem__, chunks)))
        return ids

    def _bytes_of(self, i: int) -> bytes:
        if self.kinds[i] == BYTE:
            return bytes([int(self.strings[i][3:5], 16)])
        return {CONTROL: b"", UNKNOWN: self.unknown}.get(self.kinds[i], self.strings[i].replace(SPACE, " ").encode())

    def decode(self, ids: Iterable[int] | None) -> str:
        """Text of ``ids`` without the space that encoding puts before it; each byte that is no text becomes U+FFFD."""
        runs = [list(ids or ())]
        if not self.controls.isdisjoint(runs[0]):  # they have no text, but part the bytes of a character
            runs = [list(run) for control, run in groupby(runs[0], self.controls.__contains__) if not control]
        texts = [_readable(b"".join(map(self.text_of.__getitem__, run))) for run in runs]
        if self.prefixed and runs and runs[0] and self.strings[runs[0][0]].startswith(SPACE):
            texts[0] = texts[0][1:]
        return "".join(texts)


def _readable(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return "".join("\ufffd" if "\udc80" <= c <= "\udcff" else c for c in data.decode("utf-8", "surrogateescape"))


class _Words(dict):
    """Ids of the words met so far, as the bytes of an array; long words are not kept."""

    def __init__(self, coder: PieceCoder):
        self.coder = coder

    def __missing__(self, word: str) -> bytes:
        ids = self.coder.tokens(word).tobytes()
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


@lru_cache(2)
def _coder(model: bytes) -> PieceCoder:
    return PieceCoder(model)


def _model(df: DataFrame, model_path: str):
    """The model file's content, sent once to each executor. Its size does not depend on the data."""
    send_package(df.sparkSession)
    with open(model_path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def _numbers(values: array):
    import pyarrow as pa

    return pa.Array.from_buffers(pa.int32(), len(values), [None, pa.py_buffer(values)])


def encode(df: DataFrame, model_path: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add ``into``: the ids of the whole ``text``, without marks for its begin and end."""
    model = _model(df, model_path)

    def ids_of(texts):
        import pyarrow as pa

        coder, flat, ends = _coder(model.value), array("i"), array("i", [0])
        for value in texts:
            flat.extend(coder.encode(value.as_py()))
            ends.append(len(flat))
        return pa.ListArray.from_arrays(_numbers(ends), _numbers(flat))

    return with_column(df, text, into, "array<int>", ids_of)


def decode(df: DataFrame, model_path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add ``into``: the text of ``ids``."""
    model = _model(df, model_path)

    def texts_of(lists):
        import pyarrow as pa

        coder, flat = _coder(model.value), lists.flatten().to_numpy(zero_copy_only=False).tolist()
        texts, end = [], 0
        for size in lists.value_lengths().fill_null(0).to_pylist():
            texts.append(coder.decode(flat[end : end + size]))
            end += size
        return pa.array(texts, pa.string())

    return with_column(df, ids, into, "string", texts_of)
