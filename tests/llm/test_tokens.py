"""Token operators against the tokenizers themselves. All texts are made up for these tests."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollfold.llm import encode as pieces
from rollfold.llm.encode import PieceTable, encode
from rollfold.llm.packing import best_fit, pack_documents, sequences
from rollfold.llm.token_counts import count_tokens
from rollfold.llm.token_records import build_index, fetch_records, frame, read_frame, with_starts, write_records
from rollfold.session import new_run_dir

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, frame string, row long"  # the last two clash with names used inside
ROWS = [(2, "Hello, world!\n\n\n  twice  ", "x", 1), (1, None, None, None), (3, "", "x", 2), (3, "", "x", 2),
        (None, "no id <|endoftext|> here", "x", 3), (4, "long text, " * 3000, "x", 4)]


def ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_pieces_give_the_tokenizers_own_ids(path):
    random.seed(3)
    parts = ["a", "a,", "b\"x", "'s", "--", " ", " ", "\n", "\t", "é", "é", "\x1c", "\xa0", "İ", "Σ", "1", "!!", "<|endoftext|>", "word"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 9))) for _ in range(5000)]
    t = Tokenizer.from_file(path)
    for text, found in zip(texts, encode(path, "<u2", texts), strict=True):
        assert np.frombuffer(found, "<u2").tolist() == t.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_new_words_are_encoded_together_and_kept(path, monkeypatch):
    """Words still in use outlast the emptying of the table; letters that become two do not shift other words' ids."""
    monkeypatch.setattr(pieces, "MAX_KNOWN", 100)
    table, asked = PieceTable(path, tuple), []
    own = table.tokenizer

    class Asked:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return own.encode_batch_fast(texts, **options)

    table.tokenizer = Asked()
    random.seed(4)
    words = ["".join(random.choices("abcdeéß", k=7)) for _ in range(60)]
    for i in range(8):
        new = ["".join(random.choices("xyzİǅ" if i % 2 else "xyz", k=9)) for _ in range(30)]
        text = " ".join(["first", *words, *new])
        values, which, _ = table.look_up([text])
        assert [t for k in which for t in values[k]] == own.encode(text, add_special_tokens=False).ids
        if i % 2 == 0:
            assert len(asked) <= 2  # the first word of the text, and all others as one text
        assert i == 0 or not any(w in t for t in asked for w in words)
        asked.clear()


@pytest.mark.parametrize("max_frames", [2, 50_000])
def test_records_round_trip(spark, max_frames):
    out = new_run_dir(spark, "records")
    write_records(spark.createDataFrame(ROWS, SCHEMA), BYTES, f"{out}/r", max_frames=max_frames)
    found = with_starts(build_index(spark, f"{out}/r", f"{out}/i", BYTES)).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, 1, 2, 3, 3, 4]
    text = {r[0]: r[1] for r in ROWS}
    start = 0
    for r in found:
        own = np.array([*ids(BYTES, text[r.doc_id]), 0], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(own), zlib.crc32(own))
        start += len(own)


def test_records_fetched_in_any_order(spark):
    """Rows of the index, repeated and from several files, bring their own tokens."""
    out = new_run_dir(spark, "records")
    write_records(spark.createDataFrame(ROWS, SCHEMA), BYTES, f"{out}/r", max_frames=2)
    index = build_index(spark, f"{out}/r", f"{out}/i", BYTES)
    wanted = index.where("doc_id in (4, 2)").union(index.where("doc_id = 2")).withColumn("row", F.lit("own"))
    found = fetch_records(spark, wanted, BYTES).collect()
    text = {r[0]: r[1] for r in ROWS}
    assert sorted(r.doc_id for r in found) == [2, 2, 4]
    assert all(r.ids == [*ids(BYTES, text[r.doc_id]), 0] and r.row == "own" for r in found)
    assert fetch_records(spark, wanted.limit(0), BYTES).collect() == []


def test_damaged_record_raises():
    data = bytearray(frame(7, b"\1\0\2\0") + b"\n")
    assert read_frame(bytes(data)) == (7, b"\1\0\2\0", len(data))
    data[18] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        read_frame(bytes(data))


def test_counts(spark):
    found = count_tokens(spark.createDataFrame(ROWS, SCHEMA), BYTES).collect()
    assert sorted((r.n_bytes, r.n_tokens, r.over_limit) for r in found) == sorted(
        (len((t or "").encode()), n := len(ids(BYTES, t)), n > 1024) for _, t, *_ in ROWS)
    assert count_tokens(spark.createDataFrame([], SCHEMA), BYTES).count() == 0


def test_packing_keeps_every_token(spark):
    packed = pack_documents(spark.createDataFrame(ROWS, SCHEMA), WORDS, max_tokens=64, keep_ids=True)
    rows = packed.collect()
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
        assert zlib.crc32(np.array(r.ids, "<u4")) == r.ids_crc32
    for own in places.values():
        assert [o for o, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:i]) for i in range(len(own))]
    assert sum(r.length for r in rows) == sum(len(ids(WORDS, t)) + 1 for _, t, *_ in ROWS)
    assert max(len(r.ids) for r in sequences(packed).collect()) <= 64
    assert pack_documents(spark.createDataFrame([], SCHEMA), WORDS).count() == 0


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
def test_every_capacity_holds(rule):
    lengths = np.random.default_rng(1).integers(1, 100, 2000)
    cap = (100, 5, 12_000)
    sequence, offset = best_fit(lengths, cap, (1, 0.1, 0.1), rule)
    for s in np.unique(sequence):
        own = lengths[sequence == s]
        assert own.sum() <= cap[0] and len(own) <= cap[1] and (own**2).sum() <= cap[2]
        assert sorted(offset[sequence == s])[-1] < cap[0]
    assert sequence.max() + 1 <= 1.25 * lengths.sum() / 100
