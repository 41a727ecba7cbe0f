"""Byte-pair encoding and decoding as streaming transducers.

A vocabulary with word ends lists its merges in order of rank. Text that has not
been read yet can change a merge decision only so far back: each step back needs
a merge of a higher rank than the one before. :func:`sufficient_lookahead` takes
the longest such chain from the merge list. Once that many symbols follow a
token, nothing can change it, so it is emitted and dropped from the buffer; a
word of any length is encoded in constant memory.

Decoding reverses the byte alphabet with an incremental UTF-8 decoder, which
keeps at most three pending bytes between tokens.

Null and empty texts have no tokens. Rows, repeated rows and other columns are
passed through; the table may be empty.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

from pyspark.sql import DataFrame

from kontor.llm.workers import send_package

WINDOW = 256  # symbols tokenised beyond the lookahead before tokens are emitted
CACHED_WORDS = 500_000  # words whose tokens a worker remembers
ROWS_AT_ONCE = 256  # texts whose tokens are held in a worker at a time


def byte_alphabet() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable bytes stand for themselves; the others take the code points from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Symbols after a token's end beyond which no text can change the token.

    ``reach[x]`` is how far left of ``x`` a change can spread through merges of a
    higher rank than those seen so far. Merges are visited from the last to the
    first. The uncertain token on the right may be any token that starts with
    the left part of the earlier merge, so a merge counts for all the left
    descendants of its right part.
    """
    first_part = {a + b: a for a, b in merges}
    reach: dict[str, int] = {}
    longest = 0
    for left, right in reversed(merges):
        far = len(left) + reach.get(left, 0)
        longest = max(longest, far)
        part: str | None = right
        while part is not None:
            if reach.get(part, 0) < far:
                reach[part] = far
            part = first_part.get(part)
    return longest + max((len(a + b) for a, b in merges), default=1)


class WordPieceCoder:
    """Encoder and decoder of one vocabulary file (JSON, BPE with a word-end suffix)."""

    def __init__(self, vocabulary_json: str):
        import regex

        spec = json.loads(vocabulary_json)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges)
        self.alphabet = byte_alphabet()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        by_length = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, by_length)) + ")") if by_length else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word_pattern = regex.compile(split["pattern"]["Regex"])
        self.strings = {i: s for s, i in (self.ids | self.special).items()}
        self.words = _Words(self)

    def encode(self, text: str | None) -> array:
        out = array("i")
        parts = self.special_pattern.split(text or "") if self.special_pattern else [text or ""]
        for part in parts:
            if part in self.special:
                out.append(self.special[part])
                continue
            # Lower case is taken character by character, so a final sigma gets no form of its own.
            normal = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            out.extend(chain.from_iterable(map(self.words.__getitem__, self.word_pattern.findall(normal))))
        return out

    def stream(self, characters: Iterable[str]) -> Iterator[int]:
        """Token ids of one word, read a character at a time."""
        buffer: list[str] = []
        for character in characters:
            buffer += [self.alphabet[b] for b in character.encode("utf-8", "replace")]
            if len(buffer) > WINDOW + self.lookahead + 4:
                stable, end = len(buffer) - self.lookahead, 0
                for token in self.merge(buffer[:-1]):  # the last symbol may yet end the word
                    if end + len(token) >= stable:
                        break
                    end += len(token)
                    yield self.ids[token]
                del buffer[:end]
        if buffer:
            buffer[-1] += self.suffix
            for token in self.merge(buffer):
                yield self.ids[token]

    def merge(self, symbols: list[str]) -> list[str]:
        """Apply the merges to ``symbols``, lowest rank first."""
        symbols, rank_of, none = list(symbols), self.ranks.get, len(self.ranks)
        ranks = [rank_of(pair, none) for pair in zip(symbols, symbols[1:])]
        while ranks:
            rank = min(ranks)
            if rank == none:
                break
            i = ranks.index(rank)
            symbols[i] += symbols.pop(i + 1)
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank_of((symbols[i], symbols[i + 1]), none)
            if i:
                ranks[i - 1] = rank_of((symbols[i - 1], symbols[i]), none)
        return symbols

    def token_strings(self) -> list[str]:
        """The vocabulary's string of each id; ids without one have an empty string."""
        return [self.strings.get(i, "") for i in range(max(self.strings) + 1)]

    def decode_text(self, ids: Iterable[int]) -> Iterator[str]:
        """Readable text of ``ids``, piece by piece: bytes are joined across tokens, word ends become spaces."""
        bytes_of = {c: b for b, c in self.alphabet.items()}
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for i in ids:
            token = self.strings[i]
            if i in self.special.values():
                yield decoder.decode(b"", True) + token
                continue
            ends = bool(self.suffix) and token.endswith(self.suffix)
            body = token[: -len(self.suffix)] if ends else token
            yield decoder.decode(bytes(bytes_of[c] for c in body)) + " " * ends
        yield decoder.decode(b"", True)


class _Words(dict):
    """Tokens of the words met so far; long words are encoded as they are read and not kept."""

    def __init__(self, coder: WordPieceCoder):
        self.coder = coder

    def __missing__(self, word: str) -> Iterable[int]:
        if len(word) > WINDOW:
            return self.coder.stream(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids = tuple(self.coder.stream(word))
        return ids


@lru_cache(2)
def _coder(vocabulary_json: str) -> WordPieceCoder:
    return WordPieceCoder(vocabulary_json)


def _vocabulary(df: DataFrame, vocabulary_path: str):
    """The vocabulary file's content, sent once to each executor. Its size does not depend on the data."""
    send_package(df.sparkSession)
    with open(vocabulary_path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def _with_column(df: DataFrame, source: str, name: str, kind: str, build) -> DataFrame:
    """Add column ``name``, made by ``build`` from slices of ``source`` as an Arrow array."""
    others = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != name]

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                kept = [i for i, n in enumerate(rows.schema.names) if n != name]
                made = build(rows.column(rows.schema.names.index(source)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(i) for i in kept] + [made], [rows.schema.names[i] for i in kept] + [name]
                )

    return df.mapInArrow(run, ", ".join([*others, f"`{name}` {kind}"]))


def encode(df: DataFrame, vocabulary_path: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add ``into``: the token ids of the whole ``text`` (no tokens for null and empty texts)."""
    vocabulary = _vocabulary(df, vocabulary_path)

    def build(texts):
        import pyarrow as pa

        coder, flat, ends = _coder(vocabulary.value), array("i"), array("i", [0])
        for value in texts:
            flat.extend(coder.encode(value.as_py()))
            ends.append(len(flat))
        return pa.ListArray.from_arrays(
            pa.Array.from_buffers(pa.int32(), len(ends), [None, pa.py_buffer(ends)]),
            pa.Array.from_buffers(pa.int32(), len(flat), [None, pa.py_buffer(flat)]),
        )

    return _with_column(df, text, into, "array<int>", build)


def decode(df: DataFrame, vocabulary_path: str, ids: str = "token_ids", into: str = "decoded", readable: bool = False) -> DataFrame:
    """Add ``into``: the text of the token ids.

    By default it is the vocabulary's own strings with a space between them, the
    form a vocabulary file without a decoder stands for. ``readable`` turns bytes
    back into text and word ends into spaces. Null ids give an empty text.
    """
    vocabulary = _vocabulary(df, vocabulary_path)

    def build(lists):
        import pyarrow as pa
        import pyarrow.compute as pc

        coder = _coder(vocabulary.value)
        if readable:
            return pa.array(["".join(coder.decode_text(x.as_py() or [])).rstrip(" ") for x in lists], pa.string())
        strings = pa.array(coder.token_strings(), pa.string()).take(lists.flatten())
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        ends = pa.array([0, *lengths.cumsum().tolist()], pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(ends, strings), " ")

    return _with_column(df, ids, into, "string", build)
