"""Near-duplicate documents by weighted five-word shingles.

Each distinct text gets a signature whose registers agree, for two texts, as often as their weighted shingles are
alike. Registers in groups of six form keys. Texts that share a key are compared with the text that shares most
keys with others, and with a few neighbours in the key's group. Where a large group stays apart after that, its texts
are grouped again by their rarest shingles, of which any two near-duplicates share one, and compared in full. Every
comparison that counts is exact.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollfold.llm.components import components
from rollfold.llm.encode import free_name, slices
from rollfold.session import new_run_dir, stage

WORDS = 5
SIMILARITY = 0.8
KEYS, ROWS = 42, 6  # two texts with similarity 0.8 share no key with a chance of 3 in a million
REGISTERS = KEYS * ROWS
NEIGHBOURS = 3  # compared on either side; groups of up to seven texts are compared in full
_GROUP = 10_000  # texts of one key's group ordered by one task
_COUNTERS = 1 << 20  # shingles are counted by hash; a shared counter costs comparisons, never a pair

_WORD = re.compile(r"\w+")


def word_hashes(text: str | None):
    import numpy as np

    words = _WORD.findall((text or "").lower())
    return np.fromiter(map(zlib.crc32, map(str.encode, words)), "u8", len(words)), words


def _mix(x):
    """A bijection of 64-bit integers that scatters them."""
    import numpy as np

    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingles(words):
    """Hashes of all runs of five words; a shorter text is one shingle, a text without words has none."""
    import numpy as np

    n = max(min(len(words), 1), len(words) - WORDS + 1)
    out = np.zeros(n, "u8")
    for i in range(min(WORDS, len(words))):
        out = _mix(out + words[i:i + n] + np.uint64(0x9E3779B97F4A7C15))
    return out


def signatures(texts: Sequence):
    """Registers of weighted shingle sets, one row per text.

    Every shingle sends arrivals at random times, the more often the greater its weight, each to one register.
    A register keeps the shingle that arrived first. Arrivals later than the last first arrival change nothing,
    so a text's process ends there. A shingle weighs 1 plus the logarithm of its count.
    """
    import numpy as np

    sets = [np.unique(s, return_counts=True) for s in texts]
    own = np.repeat(np.arange(len(sets)), [len(s[0]) for s in sets])
    item = np.concatenate([s[0] for s in sets] or [np.zeros(0, "u8")])
    weight = 1 + np.log(np.concatenate([s[1] for s in sets] or [np.ones(0)]))
    first = np.full(len(sets) * REGISTERS, np.inf)
    holder = np.zeros(len(first), "u8")
    time, drawn, draw = np.zeros(len(item)), 0, 1
    last = np.full(len(sets), np.inf)
    while len(item):
        bits = _mix(item[:, None] + np.arange(drawn + 1, drawn + draw + 1, dtype="u8") * np.uint64(0xD1342543DE82EF95))
        wait = -np.log(((bits >> np.uint64(24)).astype("f8") + 0.5) / (1 << 40))
        at = time[:, None] + np.cumsum(wait, 1) / weight[:, None]
        time = at[:, -1]
        row, column = np.nonzero(at < last[own][:, None])
        when, who = at[row, column], item[row]
        to = own[row] * REGISTERS + ((bits[row, column] & np.uint64(0xFFFFFF)) * np.uint64(REGISTERS) >> np.uint64(24)).astype("i8")
        np.minimum.at(first, to, when)
        won = first[to] == when
        holder[to[won]] = who[won]
        last = first.reshape(-1, REGISTERS).max(1)
        stay = time < last[own]
        own, item, weight, time = own[stay], item[stay], weight[stay], time[stay]
        drawn, draw = drawn + draw, min(2 * draw, 256)
    return holder.reshape(-1, REGISTERS)


def keys(registers):
    """One hash per group of six registers; groups at different places never agree."""
    import numpy as np

    out = np.zeros((len(registers), KEYS), "u8") + np.arange(KEYS, dtype="u8")
    for i in range(ROWS):
        out = _mix(out + registers[:, i::ROWS] + np.uint64(0x9E3779B97F4A7C15))
    return out.view("i8")


def text_keys(texts: Sequence):
    """Keys of each text's shingles, without repeats.

    A text that repeats shingles also has the keys of its plain set: near-duplicates are defined by sets, so a text
    must meet others that repeat the same shingles more or less often.
    """
    import numpy as np

    out, sets = list(keys(signatures(texts))), [np.unique(s) for s in texts]
    again = [i for i, s in enumerate(texts) if len(sets[i]) < len(s)]
    for i, plain in zip(again, keys(signatures([sets[i] for i in again])), strict=True):
        out[i] = np.union1d(out[i], plain)
    return out


def _sketch(batches):
    import numpy as np
    import pyarrow as pa

    for batch in batches:
        for part in slices(batch, 256):
            words = [word_hashes(t) for t in part.column("text").to_pylist()]
            found = [k if w else k[:0] for k, (_, w) in zip(text_keys([shingles(w) for w, _ in words]), words, strict=True)]
            offsets = np.cumsum([0, *map(len, found)]).astype("i4")
            yield pa.record_batch([
                part.column("row"), pa.array([hashlib.md5(" ".join(w).encode()).digest() for _, w in words], pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))], ["row", "same", "keys"])


def _alike(batches):
    """Pairs whose shingle sets have a Jaccard similarity of at least 0.8."""
    import numpy as np
    import pyarrow as pa

    for batch in batches:
        known, keep = {}, []
        for a, x, b, y in zip(*(batch.column(c).to_pylist() for c in ("a", "text_a", "b", "text_b")), strict=True):
            if len(known) > 2000:
                known.clear()
            for row, text in ((a, x), (b, y)):
                if row not in known:
                    known[row] = np.unique(shingles(word_hashes(text)[0]))
            p, q = known[a], known[b]
            both = len(np.intersect1d(p, q, assume_unique=True)) if min(len(p), len(q)) >= SIMILARITY * max(len(p), len(q)) else 0
            keep.append(both >= SIMILARITY * (len(p) + len(q) - both))
        yield pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _shared(total):
    """Shingles that two sets with ``total`` shingles together must share to be near-duplicates."""
    return F.ceil(total * (SIMILARITY / (1 + SIMILARITY)) - 1e-6)


def _by_rare_shingles(loose: DataFrame) -> DataFrame:
    """The rarest shingles of each text (row, component, text): shingle, row, component, n of the text, and place.

    All texts order their shingles alike, rare ones first. A near-duplicate shares at least 80% of a text's shingles,
    so the first one shared is among the first fifth; what a whole family has in common comes last.
    """
    def count(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            own = [np.unique(shingles(word_hashes(t)[0])) for t in batch.column("text").to_pylist()]
            counter, n = np.unique(np.concatenate(own or [np.zeros(0, "u8")]) % np.uint64(_COUNTERS), return_counts=True)
            yield pa.record_batch([pa.array(counter.astype("i8")), pa.array(n)], ["counter", "n"])

    counts = loose.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    shared = loose.sparkSession.sparkContext.broadcast((counts["counter"].to_numpy(), counts["n"].to_numpy()))

    def rarest(batches):
        import numpy as np
        import pyarrow as pa

        often = np.zeros(_COUNTERS, "i8")
        often[shared.value[0]] = shared.value[1]
        for batch in batches:
            for part in slices(batch, 256):
                found = []
                for text in part.column("text").to_pylist():
                    own = np.unique(shingles(word_hashes(text)[0]))
                    own = own[np.lexsort((own, often[own % np.uint64(_COUNTERS)]))]
                    found.append((own[:len(own) - int(np.ceil(SIMILARITY * len(own) - 1e-6)) + 1], len(own)))
                sizes = np.array([len(f) for f, _ in found])
                take = pa.array(np.repeat(np.arange(len(found)), sizes))
                yield pa.record_batch([
                    pa.array(np.concatenate([f for f, _ in found]).view("i8")), part.column("row").take(take),
                    part.column("component").take(take), pa.array(np.repeat([n for _, n in found], sizes)),
                    pa.array(np.concatenate([np.arange(k) for k in sizes]))], ["shingle", "row", "component", "n", "place"])

    return loose.select("row", "component", "text").mapInArrow(rarest, "shingle long, row long, component long, n long, place long")


def _verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The near-duplicates among ``pairs``; ``texts`` is moved, so it should hold little more than the texts they name."""
    side = lambda c: texts.select(F.col("row").alias(c), F.col("text").alias(f"text_{c}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "text_a", "b", "text_b").mapInArrow(_alike, "a long, b long")


def near_duplicates(rows: DataFrame) -> DataFrame:
    """row and class_row of every row: rows of one class are near-duplicates of each other, directly or in a chain.

    ``rows`` has a unique ``row`` and ``text`` and must be a stored table. Links join texts whose five-word shingles
    have a Jaccard similarity of 0.8 or more; case and punctuation do not count. Texts with the same words are one
    text, so copies cost no comparisons; that includes texts without words, null texts among them. class_row is the
    smallest row of the class.
    """
    spark = rows.sparkSession
    folder = new_run_dir(spark, "near-text")
    sketch = stage(rows.select("row", "text").mapInArrow(_sketch, "row long, same binary, keys array<long>"), f"{folder}/sketch")
    first = sketch.groupBy("same").agg(F.min("row").alias("row"))
    firsts = stage(sketch.drop("same").join(first.select("row"), "row", "left_semi"), f"{folder}/firsts")

    each = firsts.select(F.explode("keys").alias("key"), "row")
    shared = each.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = stage(each.join(shared, "key"), f"{folder}/members")
    met = stage(members.select("row").distinct(), f"{folder}/met")
    texts = stage(rows.select("row", "text").join(met, "row", "left_semi"), f"{folder}/texts")  # all that any pair can name
    central = members.groupBy("row").agg(F.sum("n").alias("score"))
    leaders = members.join(central, "row").groupBy("key").agg(F.max_by("row", F.struct("score", "row")).alias("leader"))
    pair = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    led = members.join(leaders, "key").where("row != leader").select(*pair("row", "leader")).distinct()
    links = stage(_verify(led, texts), f"{folder}/links")

    # What the leaders did not join is compared with neighbours in each group.
    known = components(links)
    placed = members.join(known.withColumnRenamed("node", "row"), "row", "left").withColumn(
        "component", F.coalesce("component", "row"))
    apart = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    part = F.pmod(F.xxhash64("row"), F.ceil(F.col("n") / _GROUP))
    after = (Window.partitionBy("key", "part").orderBy(F.xxhash64("key", "row"), "row")
             .rowsBetween(1, 2 * NEIGHBOURS))
    ahead = (placed.join(apart.select("key"), "key", "left_semi").withColumn("part", part)
             .withColumn("after", F.collect_list(F.struct("row", "component")).over(after))
             .select("row", F.explode(F.filter("after", lambda x: x["component"] != F.col("component"))).alias("next")))
    near = ahead.select(*pair("row", "next.row")).distinct().join(led, ["a", "b"], "left_anti")
    more = stage(_verify(near, texts), f"{folder}/more-links")
    if more.take(1):
        known = components(more, known)

    # In groups too large for that, every pair that is still apart and shares a rare shingle is compared.
    place = lambda t: t.drop("component").join(known.withColumnRenamed("node", "row"), "row", "left").withColumn(
        "component", F.coalesce("component", "row"))
    large = place(members.where(F.col("n") > 2 * NEIGHBOURS + 1))
    apart = large.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    loose = stage(large.join(apart.select("key"), "key", "left_semi").select("row", "component").distinct()
                  .join(texts, "row"), f"{folder}/loose")
    if loose.take(1):
        rare = _by_rare_shingles(loose)
        several = rare.groupBy("shingle").agg(F.count("*").alias("texts"), F.min_by("row", F.xxhash64("row")).alias("leader"),
                                              F.min("component").alias("low"), F.max("component").alias("high"))
        rare = stage(rare.join(several.where("low < high").drop("low", "high"), "shingle"), f"{folder}/rare")
        led = rare.where((F.col("texts") > 2 * NEIGHBOURS + 1) & (F.col("row") != F.col("leader"))).select(*pair("row", "leader")).distinct()
        found = stage(_verify(led, loose), f"{folder}/rare-led")
        if found.take(1):
            known = components(found, known)
            rare = place(rare)
        x, y = rare.alias("x"), rare.alias("y")
        must = _shared(F.col("x.n") + F.col("y.n"))
        met = x.where(F.col("place") <= F.col("n") - _shared(2 * F.col("n"))).join(y, (
            (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
            & (F.struct("x.n", "x.row") < F.struct("y.n", "y.row"))
            & (F.col("x.place") <= F.col("x.n") - must) & (F.col("y.place") <= F.col("y.n") - must)))
        found = stage(_verify(met.select(*pair("x.row", "y.row")).distinct().join(led, ["a", "b"], "left_anti"), loose),
                      f"{folder}/rare-links")
        if found.take(1):
            known = components(found, known)

    classes = first.join(known.withColumnRenamed("node", "row"), "row", "left").select(
        "same", F.coalesce("component", "row").alias("class_row"))
    return sketch.select("row", "same").join(classes, "same").select("row", "class_row")


def classes(docs: DataFrame) -> DataFrame:
    """doc_id, class_id (the smallest doc_id of its class), class_size and kept (one row of each class) of every row.

    Needs doc_id and text; other columns are ignored. Null ids are never a class_id unless the class has no other.
    """
    folder = new_run_dir(docs.sparkSession, "near-text-rows")
    rows = stage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                 .withColumn("row", F.monotonically_increasing_id()), folder)
    found = rows.select("row", "doc_id").join(near_duplicates(rows), "row")
    kept = found.groupBy("class_row").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"),
                                          F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("kept_row"))
    return found.join(kept, "class_row").select("doc_id", "class_id", "class_size", (F.col("row") == F.col("kept_row")).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """All columns of one row of each class: the first one in the table."""
    row = free_name(docs.columns, "row")
    rows = stage(docs.withColumn(row, F.monotonically_increasing_id()), new_run_dir(docs.sparkSession, "near-text-rows"))
    found = near_duplicates(rows.select(F.col(row).alias("row"), "text"))
    return rows.join(found.where("row = class_row").select(F.col("row").alias(row)), row, "left_semi").select(*docs.columns)
