"""Best-fit packing of documents into training sequences under several capacities at once."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollfold.llm.encode import encode, id_type, slices
from rollfold.session import new_run_dir, stage

# Pieces packed together by one task; the loss is at most about one unfilled sequence for each such group.
GROUP_PIECES = 20_000


def best_fit(lengths: Sequence[int], capacity: Sequence[int], weights: Sequence[float], rule: str = "residual_norm"):
    """Sequence and offset of every piece, longest first.

    A piece needs its length in tokens, one document and its squared length in attention cost. It goes to an
    open sequence with room in all three: by ``residual_norm`` the one whose weighted free room is smallest
    after placing it, by ``dot_product`` the one whose weighted free room lies most in the piece's direction.
    A new sequence opens only where none has room. Ties go to the older sequence.
    """
    import numpy as np

    lengths = np.asarray(lengths, "i8")
    cap, weights = np.asarray(capacity, "f8"), np.asarray(weights, "f8")
    sequence, offset = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8")
    free = np.empty((3, 1024))  # room of the open sequences, as shares of the capacities
    names, n, made = np.empty(1024, "i8"), 0, 0
    smallest = lengths.min(initial=0)
    for k in np.argsort(-lengths, kind="stable"):
        size = int(lengths[k])
        need = np.array([size, 1, size * size]) / cap
        rest = free[:, :n] - need[:, None]
        fits = np.flatnonzero((rest > -1e-9).all(0))
        if len(fits):
            if rule == "dot_product":
                room = free[:, fits]
                score = -(weights * need) @ room / np.sqrt((weights[:, None] * room**2).sum(0))
            else:
                score = weights @ rest[:, fits]**2
            at = fits[score.argmin()]
        else:
            if n == len(names):
                free, names = np.concatenate([free, free], 1), np.concatenate([names, names])
            at, n, made = n, n + 1, made + 1
            free[:, at], names[at] = 1, made - 1
        sequence[k], offset[k] = names[at], round((1 - free[0, at]) * cap[0])
        free[:, at] -= need
        if free[0, at] * cap[0] < smallest - 1e-6 or free[1, at] * cap[1] < 1 - 1e-6:  # closed: nothing more can fit
            free[:, at:n - 1], names[at:n - 1] = free[:, at + 1:n].copy(), names[at + 1:n].copy()
            n -= 1
    return sequence, offset


def pieces(docs: DataFrame, tokenizer: str, max_tokens: int, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Every document's ids, then ``end_id``, cut into pieces of ``max_tokens``; only longer documents are cut."""
    kind = id_type(tokenizer)

    def cut(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for part in slices(batch):
                found = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(),
                                       encode(tokenizer, kind, part.column("text").to_pylist()), strict=True):
                    ids = np.append(np.frombuffer(ids, kind), end_id).astype("<u4")
                    for i, at in enumerate(range(0, len(ids), max_tokens)):
                        own = ids[at:at + max_tokens]
                        found.append((doc_id, i, at, len(own), zlib.crc32(own), own if keep_ids else None))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found, strict=True), kinds, strict=True)],
                                      ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"))


def pack_documents(docs: DataFrame, tokenizer: str, max_tokens: int = 2048, max_docs: int | None = None,
                   max_cost: int | None = None, weights: Sequence[float] = (1.0, 0.001, 0.001),
                   rule: str = "residual_norm", keep_ids: bool = False, max_piece: int | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``max_tokens`` tokens, ``max_docs`` pieces and ``max_cost``
    attention cost (the sum of squared lengths).

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset, and ids if asked.
    Needs doc_id and text; other columns are ignored. A null or empty text is a piece that holds the end id
    alone; repeated and null ids keep their rows. Documents are cut into pieces of at most ``max_piece`` tokens, a full
    sequence unless given. ``max_cost`` must allow one full piece; it can only exclude anything where pieces are shorter
    than a sequence.

    Pieces are dealt at random to groups of bounded size, and each group is packed by itself.
    """
    max_docs, max_cost, max_piece = max_docs or max_tokens, max_cost or max_tokens**2, min(max_piece or max_tokens, max_tokens)
    if max_cost < max_piece**2:
        raise ValueError("max_cost is less than the cost of one full piece")
    spark = docs.sparkSession
    cut = stage(pieces(docs, tokenizer, max_piece, keep_ids=keep_ids).withColumn("row", F.monotonically_increasing_id()),
                new_run_dir(spark, "pieces"))
    groups = max(1, -(-cut.count() // GROUP_PIECES))
    capacity = (max_tokens, max_docs, max_cost)

    def pack(frame):
        frame = frame.sort_values("row")
        sequence, offset = best_fit(frame["length"].to_numpy(), capacity, weights, rule)
        frame["sequence_id"], frame["offset"] = frame["group"] * (1 << 32) + sequence, offset
        return frame[["row", "sequence_id", "offset"]] if keep_ids else frame.drop(columns=["row", "group"])

    dealt = cut.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
    if keep_ids:  # only lengths travel to the packing tasks
        places = dealt.select("row", "length", "group").groupBy("group").applyInPandas(pack, "row long, sequence_id long, offset long")
        return cut.join(places, "row").drop("row")
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return dealt.drop("ids").groupBy("group").applyInPandas(pack, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed training sequences: sequence_id and ids, from pieces packed with ``keep_ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # bounded by the capacity of a sequence
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
