"""Alignment of the tokens that two tokenizers give the same text, and how often each pair of ids is aligned.

Both token lists cover the text without gaps. Sorted by start, a token that begins where all tokens before it have
ended opens a new group; the tokens of one group cover the same bytes. Texts are cut into parts that neither tokenizer
reaches over, and each distinct part is aligned once per worker process.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterable

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollfold.llm.encode import Known, slices
from rollfold.llm.pieces import LETTERS, MARKS, marks_apart, parts
from rollfold.session import new_run_dir, stage

MAX_KNOWN = 250_000
# Documents are gathered into blocks of about so many links between distinct ids; one task looks up one block's pairs.
BLOCK_LINKS = 1_000_000

_OTHER_SPACE = re.compile(r"[^\S \n]")


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def coalesce(starts, ends):
    """Group numbers of intervals: a group ends where the next interval starts at or after all ends so far.

    Returns the order of the intervals by start and, in that order, each one's group.
    """
    import numpy as np

    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    return order, np.concatenate([np.zeros(min(len(order), 1), "i8"), np.cumsum(starts[order][1:] >= reach[:-1])])


class Aligner:
    """Aligns a byte-level tokenizer (A) with a sentencepiece model (B) on a space followed by the text."""

    def __init__(self, a: str, b: str):
        import numpy as np
        import sentencepiece
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(a), sentencepiece.SentencePieceProcessor(model_file=b)
        self.a.encode_special_tokens = True
        values, model = _byte_values(), self.b
        text = lambda s: bytes(map(values.__getitem__, s)) if all(c in values for c in s) else s.encode()
        self.bytes_a = [text(self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())]
        self.bytes_b = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else
                        model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
        self.sizes = np.array([*map(len, self.bytes_a), *map(len, self.bytes_b)])
        with open(a, encoding="utf-8") as f:
            pre = json.load(f).get("pre_tokenizer") or {}
        plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        pieces = [model.id_to_piece(i).replace("▁", " ") for i in plain]
        # A splits before white space, and between a letter and a mark; B must not reach over those places either.
        self.cuts = pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and parts(pieces) is not None
        word = rf"[ \n]*[{LETTERS}]+(?=[{MARKS}])|" if marks_apart(pieces) else ""
        self.pattern = re.compile(rf"{word}[ \n]+[^ \n]*|[^ \n]+")
        self.known = Known(MAX_KNOWN, work_out=lambda part: next(iter(self.align([part]))))

    def parts(self, text: str) -> list[str]:
        text = " " + text
        return self.pattern.findall(text) if self.cuts and not _OTHER_SPACE.search(text) else [text]

    def _pieces(self, parts: list[str]) -> list[list[int]]:
        """B's ids. The model puts a space before every text, which a line feed keeps apart from the part."""
        if self.cuts:
            return [ids[2:] for ids in self.b.encode(["\n" + p for p in parts], num_threads=1)]
        return self.b.encode([p[1:] for p in parts], num_threads=1)

    def align(self, parts: list[str]) -> Iterable[tuple]:
        """For each part: its groups as text, its linked id pairs, how often each is linked, and its totals.

        Groups read ``a1,a2|b1;a3|b2``. A pair is the A id shifted by 32 bits, plus the B id. The totals are the numbers of A
        tokens, B tokens, groups and links, and 1 where a tokenizer changes the part's bytes; such a part has no tokens.
        """
        import numpy as np

        ids_a = [e.ids for e in self.a.encode_batch_fast(parts, add_special_tokens=False)]
        ids_b = self._pieces(parts)
        changed = np.zeros(len(parts), "i8")
        for i, (part, a, b) in enumerate(zip(parts, ids_a, ids_b, strict=True)):
            data = part.encode()
            if b"".join(map(self.bytes_a.__getitem__, a)) != data or b"".join(map(self.bytes_b.__getitem__, b)) != data:
                ids_a[i], ids_b[i], changed[i] = [], [], 1
        n_a, n_b = np.array([*map(len, ids_a)]), np.array([*map(len, ids_b)])
        a = np.fromiter((i for ids in ids_a for i in ids), "i8", n_a.sum())
        b = np.fromiter((i for ids in ids_b for i in ids), "i8", n_b.sum())
        size_a, size_b = self.sizes[a], self.sizes[b + len(self.bytes_a)]
        end_a, end_b = np.cumsum(size_a), np.cumsum(size_b)  # a part without tokens has no room in either
        order, group = coalesce(np.concatenate([end_a - size_a, end_b - size_b]), np.concatenate([end_a, end_b]))
        of = np.empty(len(order), "i8")
        of[order] = group
        of_a, of_b = of[:len(a)], of[len(a):]
        count = int(of_a[-1]) + 1 if len(a) else 0

        # Each distinct A id of a group is linked with each distinct B id, as often as both occur there.
        (of_x, x, times_x), (of_y, y, times_y) = _distinct(of_a, a), _distinct(of_b, b)
        many = np.bincount(of_y, minlength=count)
        repeat = many[of_x]
        left = np.repeat(np.arange(len(x)), repeat)
        right = np.arange(len(left)) + np.repeat((np.cumsum(many) - many)[of_x] - np.cumsum(repeat) + repeat, repeat)
        pairs, times = x[left] << 32 | y[right], times_x[left] * times_y[right]

        cut_a, cut_b = (np.searchsorted(o, np.arange(count + 1)).tolist() for o in (of_a, of_b))
        text_a, text_b = list(map(str, a.tolist())), list(map(str, b.tolist()))
        texts = [",".join(text_a[cut_a[g]:cut_a[g + 1]]) + "|" + ",".join(text_b[cut_b[g]:cut_b[g + 1]]) for g in range(count)]
        ends = np.searchsorted(cut_a, np.cumsum(n_a))  # the groups up to the end of each part
        links = np.searchsorted(of_x[left], np.concatenate([[0], ends]))
        sums = np.concatenate([[0], np.cumsum(times)])[links]
        totals = np.stack([n_a, n_b, np.diff(ends, prepend=0), np.diff(sums), changed], 1)
        for i, (lo, hi) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
            at = slice(links[i], links[i + 1])
            yield ";".join(texts[lo:hi]), pairs[at].tobytes(), times[at].tobytes(), totals[i].tobytes()

    def look_up(self, texts: list[str]) -> list[list[tuple]]:
        """What ``align`` gives for the parts of each text, in order; an empty text has none."""
        parts, known = [self.parts(t) if t else [] for t in texts], self.known
        missing = set().union(*parts).difference(known)
        found = {p: known.older.pop(p) for p in missing if p in known.older}
        new = list(missing.difference(found))
        found.update(zip(new, self.align(new) if new else (), strict=True))
        if len(known) + len(found) > known.most:
            known.older = dict(known)
            known.clear()
        known.update(found)
        out = [list(map(known.__getitem__, p)) for p in parts]
        for p in new:
            if len(p) > known.longest:
                known.pop(p, None)
        return out


def _distinct(groups, ids):
    """Distinct ids of each group, in order of the groups: group, id, and how often it occurs."""
    import numpy as np

    found, times = np.unique(groups << 32 | ids, return_counts=True)
    return found >> 32, found & 0xFFFFFFFF, times


@functools.lru_cache(maxsize=1)
def _aligner(a: str, b: str) -> Aligner:
    return Aligner(a, b)


def align_documents(docs: DataFrame, a: str, b: str) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, groups, pairs, times and block of every row.

    ``a`` is the file of a byte-level tokenizer, ``b`` that of a sentencepiece model. Needs doc_id and text; other columns
    are ignored. groups lists the ids that cover the same bytes, as ``a1,a2|b1;a3|b2``. pairs holds the linked id pairs
    (A id shifted by 32 bits, plus B id) once each, times how often each is linked. Rows with the same block number were
    aligned one after another. A text that is null or empty, or whose bytes a tokenizer changes, has no tokens.
    """
    most = BLOCK_LINKS

    def align(batches):
        import numpy as np
        import pyarrow as pa

        aligner = _aligner(a, b)
        block, links = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for part in slices(batch):
                groups, pairs, times, totals = [], [], [], np.zeros((part.num_rows, 5), "i8")
                for i, found in enumerate(aligner.look_up(part.column("text").to_pylist())):
                    text, pair, time, total = zip(*found) if found else [()] * 4
                    totals[i] = np.frombuffer(b"".join(total), "i8").reshape(-1, 5).sum(0)
                    keep = not totals[i, 4]
                    groups.append(";".join(text) if keep else "")
                    pairs.append(np.frombuffer(b"".join(pair) if keep else b"", "i8"))
                    times.append(np.frombuffer(b"".join(time) if keep else b"", "i8"))
                totals[totals[:, 4] > 0] = 0
                # One sort for all rows of the part: their number stands above the bits of a pair.
                keys = np.concatenate([p | i << 56 for i, p in enumerate(pairs)])
                order = np.argsort(keys, kind="stable")
                keys = keys[order]
                first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
                sums = np.add.reduceat(np.concatenate(times)[order], first) if len(first) else first
                offsets = pa.array(np.searchsorted(keys[first] >> 56, np.arange(part.num_rows + 1)).astype("i4"))
                yield pa.record_batch([
                    part.column("doc_id"), *(pa.array(totals[:, i]) for i in range(4)), pa.array(groups, pa.string()),
                    pa.ListArray.from_arrays(offsets, pa.array(keys[first] & (1 << 56) - 1)),
                    pa.ListArray.from_arrays(offsets, pa.array(sums)), pa.array(np.full(part.num_rows, block))],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times", "block"])
                links += len(first)
                if links > most:
                    block, links = block + 1, 0

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>, block long")


def pair_documents(aligned: DataFrame) -> DataFrame:
    """How many rows of each block of ``aligned`` hold each linked pair: block, pair, docs."""
    def count(batches):
        import numpy as np
        import pyarrow as pa

        def rows(block, held):
            pair, docs = np.unique(np.concatenate(held), return_counts=True)
            return pa.record_batch([pa.array(np.full(len(pair), block)), pa.array(pair), pa.array(docs)], ["block", "pair", "docs"])

        now, held = None, []
        for batch in batches:
            blocks, pairs = batch.column("block").to_numpy(), batch.column("pairs")
            starts = np.flatnonzero(np.diff(blocks, prepend=blocks[:1] - 1))
            for lo, hi in zip(starts, [*starts[1:], len(blocks)]):
                if held and blocks[lo] != now:
                    yield rows(now, held)
                    held = []
                now = blocks[lo]
                held.append(pairs.slice(lo, hi - lo).flatten().to_numpy())
        if held:
            yield rows(now, held)

    return aligned.select("block", "pairs").mapInArrow(count, "block long, pair long, docs long")


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` without pairs, times and block, but with n_best and count_sum.

    A pair's count is the number of rows that hold it. count_sum adds up the counts of all links of a row; n_best is the
    number of links whose count is the highest of their A id. ``aligned`` must be a stored table. Pairs are counted in blocks
    of rows before they are shuffled, and a task looks up only the pairs of its block.
    """
    folder = new_run_dir(aligned.sparkSession, "alignment")
    held = stage(pair_documents(aligned), f"{folder}/pairs")
    counts = held.groupBy("pair").agg(F.sum("docs").alias("docs")).withColumn("a", F.shiftright("pair", 32))
    counts = stage(counts, f"{folder}/counts")
    best = counts.groupBy("a").agg(F.max("docs").alias("most"))
    counts = counts.join(best, "a").select("pair", F.col("docs").alias("count"), (F.col("docs") == F.col("most")).alias("best"))
    looked_up = held.select("block", "pair").join(counts, "pair")
    rest = [c for c in aligned.columns if c not in ("pairs", "times", "block")]

    def add(rows, pairs):
        import numpy as np
        import pyarrow as pa

        rows = rows.combine_chunks()
        known = pairs["pair"].to_numpy()
        order = np.argsort(known)
        at = order[np.searchsorted(known, rows["pairs"].combine_chunks().flatten().to_numpy(), sorter=order)]
        times = rows["times"].combine_chunks().flatten().to_numpy()
        ends = np.cumsum(rows["pairs"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False))
        total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[ends], prepend=0)
        best, count = pairs["best"].to_numpy()[at], pairs["count"].to_numpy()[at]
        return rows.select(rest).append_column("n_best", pa.array(total(times * best))).append_column("count_sum", pa.array(total(times * count)))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name in rest)
    return aligned.groupBy("block").cogroup(looked_up.groupBy("block")).applyInArrow(add, f"{schema}, n_best long, count_sum long")
