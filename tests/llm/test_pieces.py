"""The piece coder and the token alignment against the libraries themselves. All texts are made up for these tests."""

import os
import random
from collections import Counter

import numpy as np
import sentencepiece

from rollfold.llm import alignment
from rollfold.llm.alignment import align_documents, coalesce, with_link_counts
from rollfold.llm.pieces import PieceCoder, decode_pieces, encode_pieces
from rollfold.session import new_run_dir, stage

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, ids string, block long"  # the last two clash with names used inside
PARTS = [" ", "  ", "\n", "\r", "\t", "a", "the", "ing", " {", "}", "é", "é", "中", "😀", "▁", "\x00", "1", "10", "=", "====", "𝒳",
         "<s>", "</s>", "<0x41>", "<|endoftext|>", " \n", "　", "er", "in", " hello", "world"]


def texts(count, longest=14):
    random.seed(7)
    return ["".join(random.choices(PARTS, k=random.randint(0, longest))) for _ in range(count)]


def test_pieces_encode_as_the_library():
    library, coder = sentencepiece.SentencePieceProcessor(model_file=PIECES), PieceCoder(PIECES)
    runs = [" " * i + "=" * j + "a" * i for i in range(40) for j in range(0, 70, 7)]
    for text in texts(10_000) + runs:
        assert np.frombuffer(coder.encode(text), "<i4").tolist() == library.encode(text), text


def test_pieces_decode_any_ids_as_the_library():
    library, coder = sentencepiece.SentencePieceProcessor(model_file=PIECES), PieceCoder(PIECES)
    random.seed(2)
    for _ in range(10_000):
        ids = [random.choice([random.randrange(32_000), random.randrange(260), 259]) for _ in range(random.randrange(7))]
        assert coder.decode(ids) == library.decode(ids), ids


def test_piece_round_trip_of_a_table(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rows = [(1, None), (2, ""), (2, ""), (None, "no id"), (3, "long " * 30_000), (4, "x" * 30_000), (5, " two  spaces\n")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = decode_pieces(encode_pieces(docs, PIECES), PIECES).collect()
    assert [(r.doc_id, r.text) for r in found] == [(i, t or "") for i, t in rows]
    assert [r.ids for r in found] == [[*library.encode(t or ""), library.eos_id()] for _, t in rows]
    assert encode_pieces(docs.limit(0), PIECES).collect() == []


def test_overlapping_intervals_share_a_group():
    order, group = coalesce(np.array([5, 0, 2, 0, 7]), np.array([7, 2, 5, 3, 9]))
    assert dict(zip(order.tolist(), group.tolist())) == {1: 0, 3: 0, 2: 0, 0: 1, 4: 2}


def brute_force(docs):
    """n_a, n_b, n_groups, n_links, n_best, count_sum and groups of each text, from all pairs of tokens."""
    own, rows, held = alignment.Aligner(BYTES, PIECES), [], Counter()
    for text in docs:
        a, b = own.a.encode(" " + (text or ""), add_special_tokens=False).ids, own.b.encode(text or "")
        data = [own.bytes_a[i] for i in a], [own.bytes_b[i] for i in b]
        if not text or any(b"".join(d) != (" " + text).encode() for d in data):
            rows.append(([], [], [], []))
            continue
        ends = [np.cumsum([*map(len, d)]).tolist() for d in data]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [([i for i, e in zip(a, ends[0]) if lo < e <= hi], [i for i, e in zip(b, ends[1]) if lo < e <= hi])
                  for lo, hi in zip([0, *cuts], cuts)]
        links = [(x, y) for left, right in groups for x in left for y in right]
        held.update(set(links))
        rows.append((a, b, groups, links))
    best = Counter()
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    return [(len(a), len(b), len(groups), len(links), sum(held[k] == best[k[0]] for k in links), sum(held[k] for k in links),
             ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)) for a, b, groups, links in rows]


def test_alignment_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", 500)
    rows = [None, "", " ", "a▁b", "same text", "same text", "word " * 3000, "x" * 2000, *texts(800, 30)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(rows)], SCHEMA)
    aligned = stage(align_documents(docs, BYTES, PIECES), new_run_dir(spark, "aligned"))
    found = with_link_counts(aligned).orderBy("doc_id").collect()
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found] == brute_force(rows)
    empty = stage(align_documents(docs.limit(0), BYTES, PIECES), new_run_dir(spark, "aligned"))
    assert with_link_counts(empty).collect() == []
