"""Finding benchmark passages in documents, tolerant of substituted words.

Fixed masks pick some words of a short window and ignore the others. Windows of documents and of benchmark items
that agree in the picked words of a mask are hits. Around each hit the two texts are laid side by side and compared
word by word.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollfold.llm.encode import slices
from rollfold.session import new_run_dir, stage

# Words of a window that count (1) or are ignored (0). Wherever a fifth of 8 to 25 words in a row is replaced, at
# least one mask fits between the replaced words.
MASKS = ("111111", "1101111", "11110011", "110101011", "110011011")
WINDOW = 25  # words compared around a hit; shorter items are compared whole
SHARE = 0.8  # of those words that must be equal
# Benchmark words held in memory by each task at a time; larger benchmarks are compared block after block.
BLOCK_WORDS = 1_000_000

_HITS = 1_000_000  # hits looked at together; one very common window cannot fill the memory

_WORD = re.compile(r"\w+")


def _hashes(texts: Sequence[str]):
    """Hashes of all words, valid within this process, and where each text starts."""
    import numpy as np

    words = [_WORD.findall(t.lower()) for t in texts]
    starts = np.cumsum([0, *map(len, words)])
    return np.fromiter((hash(w) for t in words for w in t), "i8", starts[-1]).view("u8"), starts


def _picked(words, mask: str):
    """A hash of the picked words of the window at each position that has a whole one."""
    import numpy as np

    out = np.zeros(max(0, len(words) - len(mask) + 1), "u8")
    for i, bit in enumerate(mask):
        if bit == "1":
            out += words[i:i + len(out)] * np.uint64(0x9E3779B97F4A7C15 * (2 * i + 1) & (1 << 64) - 1 | 1)
            out ^= out >> np.uint64(29)
    return out


class Benchmark:
    """The windows of one block of items, sorted by hash."""

    def __init__(self, items: Sequence[tuple[int, str]]):
        import numpy as np

        self.ids = [i for i, _ in items]
        self.words, self.starts = _hashes([t for _, t in items])
        self.tables = []
        for mask in MASKS:
            hashes = _picked(self.words, mask)
            item = np.searchsorted(self.starts, np.arange(len(hashes)), "right") - 1
            at = np.flatnonzero(np.arange(len(hashes)) + len(mask) <= self.starts[item + 1])
            at = at[np.argsort(hashes[at], kind="stable")]
            filled = np.zeros(1 << 22, bool)
            filled[hashes[at] >> np.uint64(42)] = True
            self.tables.append((mask, hashes[at], at, item[at], filled))

    def matches(self, texts: Sequence[str]) -> list[list[int]]:
        """For each text, the ids of the items it holds."""
        import numpy as np

        words, starts = _hashes(texts)
        found = [set() for _ in texts]
        lines = [np.zeros(0, "i8")]
        for mask, hashes, at, items, filled in self.tables:
            own = _picked(words, mask)
            near = np.flatnonzero(filled[own >> np.uint64(42)])
            low, high = np.searchsorted(hashes, own[near], "left"), np.searchsorted(hashes, own[near], "right")
            ends = np.cumsum(high - low)
            cuts = [*np.searchsorted(ends, np.arange(0, ends[-1:].sum(), _HITS), "right").tolist(), len(near)]
            for i, j in zip(cuts, cuts[1:]):
                many = (high - low)[i:j]
                hit = np.arange(many.sum()) + np.repeat(low[i:j] - np.cumsum(many) + many, many)
                place = np.repeat(near[i:j], many)
                doc = np.searchsorted(starts, place, "right") - 1
                lines.append(np.unique((doc * len(self.ids) + items[hit]) << 32 | place - at[hit] + (1 << 31)))
        # A line is one way to lay an item along a text, however many hits lie on it; it needs one comparison.
        for line in np.unique(np.concatenate(lines)).tolist():
            (doc, item), shift = divmod(line >> 32, len(self.ids)), (line & 0xFFFFFFFF) - (1 << 31)
            if self.ids[item] not in found[doc] and self._holds(words, shift, item, starts[doc], starts[doc + 1]):
                found[doc].add(self.ids[item])
        return [sorted(f, key=lambda i: (i is not None, i)) for f in found]

    def _holds(self, words, shift: int, item: int, start: int, end: int) -> bool:
        import numpy as np

        a, b = self.starts[item], self.starts[item + 1]
        size = min(WINDOW, b - a)
        a, b = max(a, start - shift), min(b, end - shift)
        if b - a < size:
            return False
        same = np.concatenate([[0], np.cumsum(self.words[a:b] == words[a + shift:b + shift])])
        return bool((same[size:] - same[:-size]).max() >= SHARE * size)


@functools.lru_cache(maxsize=1)
def _built(shared) -> Benchmark:
    return Benchmark(shared.value)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, into: str = "items") -> DataFrame:
    """All rows and columns of ``docs`` and, in column ``into``, the ids of the benchmark items that the text holds.

    A text holds an item if 25 words in a row, or all words of a shorter item, line up with it and at most a
    fifth of them differ. Case and punctuation do not count. Items of fewer than six words are too short to tell and
    match nothing; one of six words matches only as it stands. Needs text in ``docs``, item_id and text in ``benchmark``; null texts match nothing.
    """
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    words = items.agg(F.sum(F.size(F.split("text", r"(?U)\W+")))).first()[0] or 0
    blocks = -(-words // BLOCK_WORDS) or 1
    docs = docs.drop(into).withColumn(into, F.array().cast("array<bigint>"))
    at, to = docs.columns.index("text"), docs.columns.index(into)
    schema = T.StructType(docs.schema.fields)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast([(r.item_id, r.text) for r in rows])

        def match(batches, shared=shared):
            import pyarrow as pa

            for batch in batches:
                for part in slices(batch):
                    new = _built(shared).matches([t or "" for t in part.column(at).to_pylist()])
                    old = part.column(to).to_pylist()
                    yield part.set_column(to, into, pa.array([o + n for o, n in zip(old, new, strict=True)],
                                                                pa.list_(pa.int64())))

        if block:
            docs = stage(docs, new_run_dir(spark, "decontaminate"))
        docs = docs.mapInArrow(match, schema)
    return docs
