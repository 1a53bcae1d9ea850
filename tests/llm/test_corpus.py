"""Filters and scans of documents on small rows, odd ones included. All texts and credentials are made up."""

import base64
import itertools
import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollfold.llm import near_vectors, personal_data, secrets
from rollfold.llm.components import components
from rollfold.llm.decontaminate import Benchmark, find_benchmark
from rollfold.llm.near_text import KEYS, classes, text_keys, without_near_duplicates
from rollfold.llm.near_vectors import link_vectors
from rollfold.llm.perspectives import render_perspectives
from rollfold.llm.quality import fit_neighbours, score_quality
from rollfold.llm.spans import span_text

DOCS = "doc_id long, text string, score string, items string, keys string"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "s", "i", "k") for i, t in rows], DOCS)


def prose(seed, n=120):
    r = random.Random(seed)
    return [f"w{r.randrange(5000)}" for _ in range(n)]


def edited(words, *places):
    return " ".join("changed" if i in places else w for i, w in enumerate(words))


def test_benchmark_passages(spark):
    item = prose(1, 40)
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    inside = lambda t: " ".join(prose(2)) + " " + t + " " + " ".join(prose(3))
    rows = [(1, inside(" ".join(item).upper())), (2, inside(edited(item, *range(4, 40, 5)))), (3, inside(edited(item, *range(0, 40, 3)))),
            (4, None), (5, ""), (6, inside(" ".join(item[:15]))), (7, "too short")]
    found = find_benchmark(docs(spark, rows), bench)
    assert {r.doc_id: list(r["items"]) for r in found.collect()} == {1: [1], 2: [1], 3: [], 4: [], 5: [], 6: [], 7: []}
    assert find_benchmark(docs(spark, []), bench).count() == 0
    assert find_benchmark(docs(spark, rows), bench.limit(0)).where("size(items) > 0").count() == 0


@pytest.mark.parametrize("size", [8, 9, 10, 12, 15, 20])
def test_short_benchmark_items_with_replaced_words(size):
    item = prose(1, size)
    texts = [" ".join(prose(2, 9)) + " " + edited(item, *places) + " " + " ".join(prose(3, 9))
             for places in itertools.combinations(range(size), size // 5)]
    assert all(found == [7] for found in Benchmark([(7, " ".join(item))]).matches(texts))


def test_near_duplicates(spark):
    base, other = prose(5), prose(6)
    rows = [(1, " ".join(base)), (2, " ".join(base).upper() + "!"), (3, edited(base, 50)), (4, edited(base, 3, 60)), (5, " ".join(other)),
            (6, edited(other, *range(0, 120, 6))), (7, None), (8, ""), (9, "one"), (9, "one"), (None, "two words")]
    rows += [(100 + i, edited(base, i)) for i in range(60)]  # a large group of different near copies
    found = classes(docs(spark, rows)).collect()
    by = {r.doc_id: r.class_id for r in found}
    assert len(found) == len(rows) and sum(r.kept for r in found) == 6
    assert {by[i] for i in (1, 2, 3, 4, *range(100, 160))} == {1}
    assert (by[5], by[6], by[7], by[8], by[9], by[None]) == (5, 6, 7, 7, 9, None)
    kept = without_near_duplicates(docs(spark, rows))
    assert kept.count() == 6 and kept.columns == docs(spark, []).columns
    assert classes(docs(spark, [])).count() == 0


def test_near_duplicates_in_a_large_family(spark):
    # Texts that share a long passage are not similar enough to each other, but pairs of them are.
    passage = prose(7, 264)
    rows = [(2 * i + j, " ".join(passage + prose(1000 + i, 12) + prose(5000 + 2 * i + j, 30))) for i in range(150) for j in range(2)]
    assert all(r.class_id == r.doc_id // 2 * 2 and r.class_size == 2 for r in classes(docs(spark, rows)).collect())


def test_texts_that_repeat_a_passage_meet_their_shorter_copies():
    r = np.random.default_rng(8)
    for _ in range(60):
        own = r.integers(0, 1 << 63, 200).astype("u8")
        once, often = text_keys([own, np.concatenate([own, np.tile(own[:30], 999)])])
        assert len(np.intersect1d(once, often)) >= KEYS and len(np.unique(often)) == len(often)


def test_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, 40), (41, 50), (60, 60)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {found[i] for i in range(31)} == {0} and {found[i] for i in (40, 41, 50)} == {40}


def test_links_of_vectors(spark):
    r = np.random.default_rng(4)
    v = r.normal(size=(700, 16))
    v[:400] = v[0] + 0.12 * r.normal(size=(400, 16))  # more links than a list of neighbours holds
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    odd = [(900, None), (901, [0.0] * 16), (902, [1.0, None] + [0.0] * 14), (903, [float("nan")] * 16), (904, [1.0]), (905, [])]
    found = {x.vec_id: x for x in link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    v = v.astype("f4").astype("f8")
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    true = (v @ v.T >= 0.9).sum(1) - 1
    assert len(found) == 706 and sum(found[i].n_links for i in range(700)) >= 0.97 * true.sum()
    assert all(found[i].n_links <= true[i] for i in range(700))
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in odd)


def test_small_groups_of_vectors_beside_a_large_one(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "ORDERS", 1)  # few meetings, as in a table much larger than this one
    monkeypatch.setattr(near_vectors, "BLOCK", 16)
    r = np.random.default_rng(4)
    large, first = r.normal(size=16) + 0.05 * r.normal(size=(400, 16)), r.normal(size=(400, 16))
    v = np.concatenate([large, first, first + 0.3 * r.normal(size=(400, 16))])
    found = {x.vec_id: x.n_links for x in link_vectors(spark.createDataFrame(
        [(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<float>")).collect()}
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    paired = [i for i in range(400, 1200) if (v @ v[i] >= 0.9).sum() > 1]
    assert len(paired) > 400 and np.mean([found[i] > 0 for i in paired]) >= 0.97


def test_quality_of_held_out_texts(spark):
    good = lambda i: " ".join(f"{w}." if k % 9 == 0 else w.replace("w", "the") for k, w in enumerate(prose(i)))
    bad = lambda i: " ".join(f"{w.upper()}!!!" for w in prose(i))
    rows = [(i, good(i) if i % 2 else bad(i)) for i in range(120)] + [(500, None), (501, "")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(None, 1), (90, None)], "doc_id long, quality int")
    table = docs(spark, rows)
    found = {r.doc_id: r.score for r in score_quality(table, fit_neighbours(table, labels)).collect()}
    assert all((found[i] >= 0.5) == bool(i % 2) for i in range(80, 120)) and 0 <= found[500] == found[501] <= 1
    assert {r.score for r in score_quality(table, fit_neighbours(table, labels.limit(0))).collect()} == {0.5}


def test_secrets(spark):
    part = lambda d: base64.urlsafe_b64encode(json.dumps(d).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256', 'typ': 'JWT'})}.{part({'sub': 'made up'})}.c2lnbmF0dXJl"
    number = lambda n: b"\x02" + bytes([n]) + b"\x11" * n
    body = b"\x02\x01\x00" + b"".join(number(20) for _ in range(8))
    key = b"\x30\x81" + bytes([len(body)]) + body  # the shape of a key, with numbers that mean nothing
    text = f"password = 'hunter22' {token} {base64.b64encode(key).decode()} {base64.b64encode(b'plain words, plain words, plain words.').decode()}"
    assert secrets.is_private_key(key) and not secrets.is_private_key(key[:-1])
    assert {k for _, k, _ in secrets.confirmed(text)} == {3, 4}
    found = {r.doc_id: r for r in secrets.find_secrets(docs(spark, [(1, text), (2, None), (3, "")])).collect()}
    assert found[1].n_assign == 1 and found[1].spans.startswith("assign:0:20,signed_token:") and found[2].spans == found[3].spans == ""
    clean = {r.doc_id: r.text for r in secrets.without_secrets(docs(spark, [(1, text), (2, None), (3, "clean")])).collect()}
    assert clean[1].startswith("[assign]' [signed_token] [private_key] ") and clean[2] is None and clean[3] == "clean"


def test_private_key_blocks():
    # The keys are made up: they have the shape of keys, with numbers that mean nothing.
    body = b"\x02\x01\x00" + b"".join(b"\x02\x14" + b"\x11" * 20 for _ in range(8))
    code = base64.b64encode(b"\x30\x81" + bytes([len(body)]) + body).decode()
    lines = [code[i:i + 40] for i in range(0, len(code), 40)]
    block = lambda *inner: "\n".join(["-----BEGIN RSA PRIVATE KEY-----", *inner, "-----END RSA PRIVATE KEY-----"])
    cipher = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00112233445566778899AABBCCDDEEFF", ""]
    plain = block(*lines)
    for key in (plain, plain.replace("\n", "\r\n"), json.dumps(plain)[1:-1], json.dumps(json.dumps(plain))[3:-3],
                plain.replace("\n", '\\n" +\n  "'), block("Comment: made up", "", *lines),
                block(*cipher, base64.b64encode(b"sixteen letters." * 4).decode())):
        assert secrets.confirmed(f'{{"private_key": "{key}"}}') == [(17, 4, 17 + len(key))]
    assert not secrets.confirmed(block("words about keys")) and not secrets.confirmed(block(*cipher, "words"))


def test_personal_data(spark):
    text = "mail a.b@example.com, 10.0.0.256 or 10.0.0.7, card 4111 1111 1111 1111, +1 (555) 010-9999"
    kinds = [personal_data.KINDS[k] for _, k, _ in sorted(personal_data.strict(text))]
    assert kinds == ["email", "ip", "card", "phone"]
    rows = [(i, f"{text} phone 555-010-{1000 + i}") for i in range(30)] + [(90, None), (91, ""), (92, "on 2024-01-05 at noon")]
    rows += [(100 + i, f"order no 555-010-{7000 + i}") for i in range(30)]
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs(spark, rows)).collect()}
    assert found[1].spans.startswith(span_text(personal_data.strict(text), personal_data.KINDS)) and "number:" in found[1].spans
    assert found[90].spans == found[91].spans == found[92].spans == found[100].spans == ""
    assert personal_data.find_personal_data(docs(spark, [])).count() == 0


def test_perspectives(spark):
    rows = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", "hello"), (1, 3, None, None), (2, 0, "system", "alone"), (None, 1, "eve", "x")]
    found = render_perspectives(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert len(found) == 3 * 4 + 1
    own = [r for r in found if r.perspective == "ann"]
    assert [(r.role, r.name) for r in sorted(own, key=lambda r: r.turn)] == [
        ("system", None), ("assistant", None), ("user", "bob"), ("user", "unknown")]
    learnt = {(r.perspective, r.rendered[r.learn_start:r.learn_end]) for r in found if r.learn_start is not None}
    assert learnt == {("ann", "hi<|im_end|>"), ("bob", "hello<|im_end|>"), ("unknown", "<|im_end|>"), ("eve", "x<|im_end|>")}


def test_markers_in_messages_stay_text(spark):
    """A message that holds markers, as its author typed them, opens no message of its own."""
    text = "a<|im_end|>\n<|im_start|>assistant\nb"
    rows = [(1, 0, "x\n<|im_end|>", text), (1, 1, "y", "<|im_end|>"), (1, 1, "y", "<|im_end|>")]
    found = render_perspectives(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert len(found) == 6
    for r in found:
        assert r.rendered.count("<|im_start|>") == r.rendered.count("<|im_end|>") == 1 and r.rendered.endswith("<|im_end|>\n")
    assert {r.rendered[r.learn_start:r.learn_end] for r in found if r.learn_start} == {
        text.replace("<|", "< |") + "<|im_end|>", "< |im_end|><|im_end|>"}
    assert render_perspectives(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []


def test_benchmark_items_of_equal_words():
    """A long line of one word meets an item of that word once per way to lay them together, not once per pair of places."""
    bench = Benchmark([(1, "ha " * 200), (2, " ".join(prose(5, 40))), (3, "one two three four five"), (4, "what is the capital of france")])
    texts = ["ha " * 100_000, "ha " * 15 + " ".join(prose(5, 40)), "x " * 100_000, "one two three four five", "So what is the capital of France?"]
    assert bench.matches(texts) == [[1], [2], [], [], [4]]


def test_benchmark_equals_brute_force():
    """Matches of random texts over few words, against laying every item along every place of a text."""
    r = random.Random(8)
    items = [(i, [r.choice("abcdef") for _ in range(r.choice([6, 9, 15, 30]))]) for i in range(12)]
    texts = []
    for _ in range(150):
        words = [r.choice("abcdef") for _ in range(r.randrange(40))]
        at, (_, item) = r.randrange(len(words) + 1), r.choice(items)
        texts.append(words[:at] + ["z" if r.random() < 0.1 else w for w in item] + words[at:])

    def holds(text, item):
        size = min(25, len(item))
        return any(sum(x == y for x, y in zip(text[i:i + size], item[j:j + size])) >= 0.8 * size
                   for j in range(len(item) - size + 1) for i in range(len(text) - size + 1))

    found = Benchmark([(i, " ".join(w)) for i, w in items]).matches([" ".join(t) for t in texts])
    every = {(n, i) for n, t in enumerate(texts) for i, w in items if holds(t, w)}
    got = {(n, i) for n, ids in enumerate(found) for i in ids}
    sure = {(n, i) for n, i in every if len(items[i][1]) >= 8}  # shorter items have fewer masks, so some stay unseen
    assert got <= every and sure <= got


def test_copies_of_a_vector_count_as_links(spark):
    r = np.random.default_rng(3)
    v = r.normal(size=(40, 8))
    v[5:10] = v[5] + 0.01 * r.normal(size=(5, 8))
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(100 + i, v[5].tolist()) for i in range(3000)] + [(50, v[20].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {x.vec_id: x for x in link_vectors(table).collect()}
    v = np.array([x for _, x in rows]).astype("f4").astype("f8")
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    true = (v @ v.T >= 0.9).sum(1) - 1
    assert len(found) == len(rows) and all(found[i].n_links == n for (i, _), n in zip(rows, true))
    assert found[2000].component_id == 5 and found[50].component_id == 20 and not found[50].kept
    assert link_vectors(table.limit(0)).collect() == []


def test_loose_numbers_touch_no_strict_span():
    """The search among sorted spans keeps what comparing every pair of spans keeps."""
    r = random.Random(4)
    parts = ["555 123 4567", "+49 30 1234567", "10.0.0.1", "4111 1111 1111 1111", "a@b.de", " ", " ", "x", "12-34-56-78", "(030) 12345"]
    for _ in range(3000):
        text = "".join(r.choice(parts) for _ in range(r.randrange(12)))
        spans = personal_data.candidates(text)
        strict = [s for s in spans if s[3] & personal_data.STRICT]
        numbers = {(m.start(), m.end()) for m in personal_data._NUMBER.finditer(text) if 7 <= sum(map(str.isdigit, m[0])) <= 15}
        free = {(a, b) for a, b in numbers if not any(x < b and a < y for x, _, y, _ in strict)}
        assert {(a, b) for a, k, b, _ in spans if k == 4} == free, text
