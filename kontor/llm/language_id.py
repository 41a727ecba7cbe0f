"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts of up to ``order`` bytes is counted on
a bounded sample of labelled texts. A byte seen after a context costs
``-log2(count / (total + distinct))`` bits there; an unseen one costs the escape
``-log2(distinct / (total + distinct))`` and is looked up after the context
without its first byte, down to a uniform byte. The counts are frozen, so the
exact code length of a text is a sum over its bytes. The language with the
shortest code wins, the first by name on a tie.

Texts that are null or have no letter get the language ``und`` and score 0.
Labels that are null are not learned; with no labelled text at all every text is
``und``. Repeated rows and other columns are passed through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor.llm.workers import send_package

UNKNOWN = "und"
ORDER = 4  # bytes of context
SAMPLE_CHARS = 400_000  # labelled text per language the trees are fitted on, in expectation
SLICE_BYTES = 1 << 20  # bytes scored at a time, whatever the length of a text


class _Index:
    """Positions of 64-bit keys; -1 for absent ones."""

    def __init__(self, keys):
        import numpy as np

        self.keys = keys
        self.shift = np.uint64(64 - max(8, int(len(keys)).bit_length() + 2))
        self.slots = np.full(1 << (64 - int(self.shift)), -1, np.int32)
        at = self._slot(keys)
        self.slots[at[::-1]] = np.arange(len(keys), dtype=np.int32)[::-1]
        rest = np.flatnonzero(self.slots[at] != np.arange(len(keys)))  # keys whose slot another one has
        self.rest, self.rest_keys = rest, keys[rest]

    def _slot(self, keys):
        import numpy as np

        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def find(self, keys):
        import numpy as np

        at = self.slots[self._slot(keys)]
        missed = np.flatnonzero((at < 0) | (self.keys[at] != keys))
        at[missed] = -1
        if len(missed) and len(self.rest):
            i = np.searchsorted(self.rest_keys, keys[missed]).clip(max=len(self.rest) - 1)
            found = self.rest_keys[i] == keys[missed]
            at[missed[found]] = self.rest[i[found]]
        return at


class ContextTrees:
    """Frozen byte statistics of several languages."""

    def __init__(self, texts: dict[str, list[str]], order: int = ORDER):
        import numpy as np

        self.order, self.languages = order, sorted(texts)
        data = [self._joined([t.encode("utf-8", "replace") for t in texts[lang]]) for lang in self.languages]
        self.costs, self.grams, self.escapes, self.contexts = [], [], [], []
        below = np.full((1, len(data)), 8.0, np.float32)  # a uniform byte
        for n in range(1, order + 2):
            counted = [np.unique(self._grams(d, n)[mask], return_counts=True) for d, mask in data]
            grams = np.unique(np.concatenate([g for g, _ in counted]))
            counts = np.zeros((len(grams), len(data)))
            for lang, (g, c) in enumerate(counted):
                counts[np.searchsorted(grams, g), lang] = c
            contexts, of = np.unique(grams >> np.uint64(8), return_inverse=True)
            total, distinct = (np.zeros((len(contexts), len(data))) for _ in range(2))
            np.add.at(total, of, counts)
            np.add.at(distinct, of, counts > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + distinct) / distinct), 0.0)
                seen = np.log2((total + distinct)[of] / counts)
            if n > 1:
                below = self.costs[-1][self.grams[-1].find(grams & np.uint64((1 << 8 * (n - 1)) - 1))]
            self.costs.append(np.where(counts > 0, seen, escape[of] + below).astype(np.float32))
            self.grams.append(_Index(grams))
            self.escapes.append(escape.astype(np.float32))
            self.contexts.append(_Index(contexts))

    def _joined(self, texts: list[bytes]):
        """Texts one after the other, each after ``order`` line feeds; which bytes are text."""
        import numpy as np

        pad = b"\n" * self.order
        data = np.frombuffer(b"".join(pad + t for t in texts), np.uint8)
        mask = np.ones(len(data), bool)
        starts = np.cumsum([0, *(len(t) + self.order for t in texts)])[:-1]
        for i in range(self.order):
            mask[starts + i] = False
        return data, mask

    @staticmethod
    def _grams(data, n: int):
        """For each byte, itself and the n - 1 before it as one number."""
        import numpy as np

        keys = data.astype(np.uint64)
        for i in range(1, n):
            keys[i:] |= data[:-i].astype(np.uint64) << np.uint64(8 * i)
        return keys

    def bits(self, data):
        """Code length of each byte in each language; the first ``order`` bytes are context only."""
        import numpy as np

        whole = self._grams(data, self.order + 1)[self.order :]
        out = np.zeros((len(whole), len(self.languages)), np.float32)
        left = np.arange(len(whole))
        for n in range(self.order + 1, 0, -1):
            keys = whole[left] & np.uint64((1 << 8 * n) - 1)
            at = self.grams[n - 1].find(keys)
            found = at >= 0
            out[left[found]] += self.costs[n - 1][at[found]]
            left, keys = left[~found], keys[~found]
            context = self.contexts[n - 1].find(keys >> np.uint64(8))
            known = context >= 0
            out[left[known]] += self.escapes[n - 1][context[known]]
        out[left] += 8.0
        return out

    def code_lengths(self, texts: list[str]):
        """Total bits of each text in each language."""
        import numpy as np

        total = np.zeros((len(texts), len(self.languages)))
        pad, held, size = b"\n" * self.order, [], 0

        def score():
            data = np.frombuffer(b"".join(piece for _, piece in held), np.uint8)
            ends = np.cumsum([len(piece) for _, piece in held])
            bits = self.bits(data)
            for (row, piece), end in zip(held, ends):
                # the first bytes of a piece are the context of the others
                total[row] += bits[end - len(piece) : end - self.order].sum(axis=0, dtype=np.float64)

        for row, text in enumerate(texts):
            raw = pad + text.encode("utf-8", "replace")
            for start in range(self.order, len(raw), SLICE_BYTES):
                held.append((row, raw[start - self.order : start + SLICE_BYTES]))
                size += len(held[-1][1])
                if size >= SLICE_BYTES:
                    score()
                    held, size = [], 0
        if held:
            score()
        return total


def labelled_sample(labelled: DataFrame, text: str, lang: str, chars: int) -> dict[str, list[str]]:
    """Whole texts by language, about ``chars`` characters of each, chosen by a hash of the text."""
    usable = labelled.filter(F.col(lang).isNotNull() & F.length(text).between(1, chars)).select(
        F.col(lang).alias("lang"), F.col(text).alias("text")
    )
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.sum(F.length("text")).alias("n")).collect()}
    if not sizes:
        return {}
    shares = F.create_map(*[F.lit(x) for lang_size in sizes.items() for x in (lang_size[0], min(1.0, chars / lang_size[1]))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    texts: dict[str, list[str]] = {}
    for row in usable.filter(draw < shares[F.col("lang")]).toLocalIterator():
        texts.setdefault(row["lang"], []).append(row["text"])
    return {name: sorted(found) for name, found in texts.items()}


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_chars: int = SAMPLE_CHARS) -> ContextTrees | None:
    """Context trees of every language in ``labelled``, from a sample of ``sample_chars`` characters each."""
    texts = labelled_sample(labelled, text, lang, sample_chars)
    return ContextTrees(texts) if texts else None


def predict(df: DataFrame, trees: ContextTrees | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (the language's share of the likelihood) and ``bits_per_byte``."""
    if trees is None:
        return df.withColumns(
            {"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "bits_per_byte": F.lit(None).cast("double")}
        )
    send_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(trees)

    def score(batches):
        import numpy as np
        import pandas as pd

        for texts in batches:
            lengths = shared.value.code_lengths(list(texts))
            best = lengths.argmin(axis=1)
            shortest = lengths.min(axis=1)
            yield pd.DataFrame(
                {
                    "lang_pred": np.array(shared.value.languages, object)[best],
                    "score": 1 / np.exp2(shortest[:, None] - lengths).sum(axis=1),
                    "bits_per_byte": shortest / np.maximum(1, [len(t.encode("utf-8", "replace")) for t in texts]),
                }
            )

    from pyspark.sql.pandas.functions import PandasUDFType, pandas_udf

    scorer = pandas_udf(score, "lang_pred string, score double, bits_per_byte double", PandasUDFType.SCALAR_ITER)
    readable = has_letter(F.col(text))
    scored = df.withColumn("_ppm", scorer(F.when(readable, F.col(text)).otherwise(F.lit(""))))
    return scored.select(
        *[F.col(f"`{c}`") for c in df.columns if c not in ("lang_pred", "score", "bits_per_byte")],
        F.when(readable, F.col("_ppm.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(readable, F.col("_ppm.score")).otherwise(0.0).alias("score"),
        F.when(readable, F.col("_ppm.bits_per_byte")).alias("bits_per_byte"),
    )


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
