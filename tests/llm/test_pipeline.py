"""The stages of the corpus pipeline on small tables with odd rows. All texts and credentials are made up."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rollfold.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, items string, ROW string"


def good(seed, n=90):
    r = random.Random(seed)
    return " ".join(f"the{r.randrange(5000)}" + "." * (i % 9 == 0) for i in range(n))


def bad(seed):
    r = random.Random(seed)
    return " ".join(f"W{r.randrange(5000)}!!!" for _ in range(90))


ITEM = good(999, 40)
ODD = [(500, None), (501, ""), (None, good(502)), (503, good(503) + " password = hunter22"), (504, f"{good(504)} {ITEM} {good(505)}"),
       (505, good(1)), (506, good(506, 20_000))]


@pytest.fixture(scope="module")
def folder(spark):
    out = new_run_dir(spark, "pipeline-input")
    rows = [(i, good(i) if i % 2 else bad(i)) for i in range(60)] + ODD
    docs = spark.createDataFrame([(i, t, None, "s", len(t) if t is not None else None, "own", "own", "own") for i, t in rows], SCHEMA)
    docs.write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def test_each_stage_does_its_part(spark, folder):
    """Own columns survive whatever their names, and each stage removes or changes only what it is for."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda t: {r.doc_id for r in t.collect()}
    every = ids(docs)
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["quality"](spark, docs, folder)
    assert ids(kept) & set(range(60)) == set(range(1, 60, 2)) and {None, 503, 504, 505, 506} <= ids(kept)
    single = stages["near-duplicates"](spark, docs, folder)
    assert len(ids(single) & {1, 505}) == 1 and len(ids(single) & {500, 501}) == 1
    assert ids(single) | {1, 505, 500, 501} == every
    clean = stages["benchmark"](spark, docs, folder)
    assert ids(clean) == every - {504}
    masked = stages["secrets"](spark, docs, folder)
    before, after = ({r.doc_id: r for r in t.collect()} for t in (docs, masked))
    assert {i for i in every if before[i] != after[i]} == {503} and after[503].text.endswith(" [assign]")
    assert after[503].n_chars == len(after[503].text)
    for t in (kept, single, clean, masked):
        assert t.schema == docs.schema and {(r.score, r["items"], r.ROW) for r in t.collect()} == {("own", "own", "own")}


def test_whole_pipeline(spark, folder):
    """The result holds the tokens of every kept text, and no sequence exceeds a capacity."""
    packed = corpus_pipeline.run(spark, folder).collect()
    found = {r.doc_id for r in packed}
    assert {None, 503, 506, 3} <= found and not found & {504, *range(0, 60, 2)}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole = {}
    for r in sorted(packed, key=lambda r: r.piece):
        assert len(r.ids) == r.length <= corpus_pipeline.PIECE_TOKENS
        whole.setdefault(r.doc_id, []).extend(r.ids)
    texts = {3: good(3), None: good(502), 506: good(506, 20_000)}
    for doc, text in texts.items():
        assert whole[doc] == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
    for key in {r.sequence_id for r in packed}:
        lengths = [r.length for r in packed if r.sequence_id == key]
        assert sum(lengths) <= corpus_pipeline.SEQUENCE_TOKENS and len(lengths) <= corpus_pipeline.SEQUENCE_DOCUMENTS
        assert sum(n * n for n in lengths) <= corpus_pipeline.SEQUENCE_COST
    assert len({r.sequence_id for r in packed if r.length == corpus_pipeline.PIECE_TOKENS}) > 10  # two full pieces never share one


def test_stages_of_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert [apply(spark, docs, folder).count() for _, apply in corpus_pipeline.STAGES] == [0] * 5
