"""Token counts of whole texts, with a shortcut for strings that are one token by themselves."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollfold.llm.encode import WHOLE, PieceTable, slices


def whole_tokens(tokenizer: str) -> dict[bytes, int]:
    """Pieces proven to be a single token: every vocabulary string that the tokenizer encodes alone as one id.

    Keys are those of ``PieceTable``. The size is bounded by the vocabulary.
    """
    table = PieceTable(tokenizer, len)
    if table.lead is None:
        return {}
    texts = sorted({t for t in table.tokenizer.decode_batch([[i] for i in range(table.tokenizer.get_vocab_size())],
                                                             skip_special_tokens=False) if t and "�" not in t})
    found = table.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    whole = [t for t, e in zip(texts, found, strict=True) if len(e.ids) == 1]
    led = [t.removeprefix(table.lead) for t in whole if t.startswith(table.lead)]
    return {WHOLE + t.encode(): 1 for t in whole} | {t.encode(): 1 for t in led if t and " " not in t}


@functools.lru_cache(maxsize=1)
def _count_table(tokenizer: str, whole: frozenset) -> PieceTable:
    return PieceTable(tokenizer, len, dict.fromkeys(whole, 1))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every row.

    Needs doc_id and text; other columns are ignored. A piece proven to be one token counts at once, any other
    is merged by the tokenizer the first time a worker meets it. A null text counts as empty; null and repeated
    ids keep their rows.
    """
    whole = frozenset(whole_tokens(tokenizer))

    def count(batches):
        import numpy as np
        import pyarrow as pa

        table = _count_table(tokenizer, whole)
        for batch in batches:
            for part in slices(batch):
                texts = [t or "" for t in part.column("text").to_pylist()]
                values, which, ends = table.look_up(texts)
                before = np.append(0, np.array(values, "i8")[which].cumsum())[ends]  # tokens before each text
                yield pa.record_batch([part.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                                       pa.array(np.diff(before))],
                                      ["doc_id", "n_bytes", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
