"""Collocations: phrases whose words occur together more often than apart, mined per language.

The corpus is dealt to a few large shards. A phrase that is frequent in the whole corpus is frequent, in proportion, in
one shard at least, so the union of the phrases frequent in a shard misses none. Those candidates are then counted
everywhere by their full text. Between the steps a bitmap of fixed size tells which phrases may be candidates; it lets
some others through when it fills up, which costs time but changes no result.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollfold.llm.encode import slices
from rollfold.session import new_run_dir, stage

SHARDS = 8
FILTER_BITS = 1 << 28  # 32 MB, whatever the corpus
# Words and distinct words that a task counts at a time.
BLOCK_WORDS, BLOCK_VOCABULARY = 1_500_000, 400_000
BATCH = 1 << 15  # rows handed to Spark at once
# Parts of a language that are ranked apart before the first of each are ranked together.
RANK_PARTS = 64

# Lower-cases A to Z, turns tabs into spaces, and each mark that ends a piece of text into a line feed.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)


class _Vocabulary(dict):
    """Numbers words as they come, with a hash for each; 0 is the end of a piece, which no word is written like."""

    def __init__(self):
        super().__init__({b".": 0})
        self.hashes = [0]

    def __missing__(self, word: bytes) -> int:
        import xxhash

        self.hashes.append(xxhash.xxh3_64_intdigest(word))
        self[word] = number = len(self)
        return number


def _blocks(batches, most: int):
    """Word numbers of each language, about ``most`` at a time, with their vocabulary."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    words, held, size = _Vocabulary(), defaultdict(list), 0
    for batch in batches:
        for part in slices(batch, 512):
            texts = defaultdict(list)
            for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist(), strict=True):
                texts["und" if lang is None else lang].append((text or "").encode())
            for lang, found in texts.items():
                found.append(b"")
                line = b"\n".join(found).translate(_FOLD).replace(b"\n", b" . ")
                pieces = pc.split_pattern(pa.array([line], pa.large_binary()), b" ").flatten()
                pieces = pieces.filter(pc.not_equal(pc.binary_length(pieces), 0)).dictionary_encode()
                own = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()  # each distinct word is looked up once
                held[lang].append(np.fromiter(map(words.__getitem__, own), "u4", len(own))[pieces.indices.to_numpy()])
                size += len(pieces)
            if size > most or len(words) > BLOCK_VOCABULARY:
                yield words, {lang: np.concatenate(h) for lang, h in held.items()}
                words, held, size = _Vocabulary(), defaultdict(list), 0
    if size:
        yield words, {lang: np.concatenate(h) for lang, h in held.items()}


def _windows(words: _Vocabulary, lang: str, ids, longest: int):
    """For each length: a hash of the language and the words from each place on, and whether they are within one piece."""
    import numpy as np
    import xxhash

    word, inside = np.array(words.hashes, "u8")[ids], ids > 0
    hashes, whole = word + np.uint64(xxhash.xxh3_64_intdigest(lang.encode())), inside
    for n in range(1, longest + 1):
        if n > 1:
            hashes, whole = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + word[n - 1:], whole[:-1] & inside[n - 1:]
        yield n, hashes, whole


def _passes(bitmap, hashes):
    import numpy as np

    at = hashes & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype("u1") & 1).astype(bool)


def _filter(candidates: DataFrame):
    """A broadcast bitmap with the bit of every candidate's hash set."""
    import numpy as np

    at = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    rows = (candidates.select(F.bitmap_bucket_number(at).alias("bucket"), F.bitmap_bit_position(at).alias("at"))
            .groupBy("bucket").agg(F.bitmap_construct_agg("at").alias("bits")).toArrow())
    bits = np.zeros((FILTER_BITS >> 15, 4096), "u1")
    for bucket, found in zip(rows["bucket"].to_pylist(), rows["bits"], strict=True):
        bits[bucket - 1] = np.frombuffer(found.as_buffer(), "u1")
    return candidates.sparkSession.sparkContext.broadcast(bits.reshape(-1))


def _shard_counts(docs: DataFrame, longest: int, pairs=None) -> DataFrame:
    """lang, shard, hash and n of phrases within blocks of texts; a row without hash has the number of all words.

    Without ``pairs`` these are the phrases of one and two words, else the longer ones made of word pairs that it passes.
    """
    most = BLOCK_WORDS

    def count(batches):
        import numpy as np
        import pyarrow as pa

        shard = TaskContext.get().partitionId() % SHARDS
        for words, langs in _blocks(batches, most):
            for lang, ids in langs.items():
                found = [(pa.array([None], pa.int64()), pa.array([np.count_nonzero(ids)]))]
                for n, hashes, whole in _windows(words, lang, ids, longest if pairs else 2):
                    if pairs and n == 2:
                        linked = whole = whole & _passes(pairs.value, hashes)
                    elif pairs and n > 2:
                        whole = good[:-1] & linked[n - 2:]
                    good = whole
                    if bool(pairs) == (n > 2):
                        own, times = np.unique(hashes[whole], return_counts=True)
                        found += [(pa.array(own[i:i + BATCH].view("i8")), pa.array(times[i:i + BATCH])) for i in range(0, len(own), BATCH)]
                for key, times in found:
                    yield pa.record_batch([pa.repeat(lang, len(key)), pa.array(np.full(len(key), shard, "i4")), key, times],
                                          ["lang", "shard", "hash", "n"])

    return docs.select("lang", "text").mapInArrow(count, "lang string, shard int, hash long, n long")


def _frequent_somewhere(counts: DataFrame, min_count: int, folder: str) -> DataFrame:
    """Hashes of the phrases that reach, in some shard, the share of ``min_count`` that the shard has of its language.

    Those that all shards together have too seldom are left out again. Stores the hashes at ``folder``, after the words of
    each language and shard: Spark then knows how few those are, and does not move the counts again to join them.
    """
    words = stage(counts.where("hash is null").groupBy("lang", "shard").agg(F.sum("n").cast("decimal(19,0)").alias("part")), f"{folder}-words")
    shares = words.join(words.groupBy("lang").agg(F.sum("part").cast("decimal(19,0)").alias("total")), "lang")
    least = F.expr(f"(part * {min_count} + total - 1) div total").alias("least")
    shares = stage(shares.where("total > 0").select("lang", "shard", least), f"{folder}-shares")
    # Dealt by hash alone, the counts are in place for both sums.
    found = (counts.where("hash is not null").repartition("hash").groupBy("lang", "shard", "hash").agg(F.sum("n").alias("n"))
             .join(shares, ["lang", "shard"]).groupBy("hash").agg(F.max(F.col("n") >= F.col("least")).alias("somewhere"), F.sum("n").alias("n")))
    return stage(found.where(F.col("somewhere") & (F.col("n") >= min_count)).select("hash"), folder)


def _full_counts(docs: DataFrame, longest: int, candidates) -> DataFrame:
    """lang, phrase, words and n of all phrases that ``candidates`` passes, counted by their text."""
    most = BLOCK_WORDS

    def count(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        for words, langs in _blocks(batches, most):
            text = pa.array(words, pa.large_binary()).cast(pa.large_string())
            for lang, ids in langs.items():
                for n, hashes, whole in _windows(words, lang, ids, longest):
                    at = np.flatnonzero(whole)
                    at = at[_passes(candidates.value, hashes[at])]
                    while len(at):
                        own, group = np.unique(hashes[at], return_inverse=True)
                        one = np.empty(len(own), at.dtype)  # a place of each
                        one[group] = at
                        # Different phrases with one hash are told apart by their words, in another turn.
                        same = np.all([ids[at + k] == ids[one[group] + k] for k in range(n)], axis=0)
                        times = np.bincount(group[same], minlength=len(own))
                        for i in range(0, len(one), BATCH):
                            parts = [text.take(pa.array(ids[one[i:i + BATCH] + k])) for k in range(n)]
                            part = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())).cast(pa.string())
                            yield pa.record_batch([pa.repeat(lang, len(part)), part, pa.array(np.full(len(part), n, "i4")),
                                                   pa.array(times[i:i + BATCH])], ["lang", "phrase", "words", "n"])
                        at = at[~same]

    found = docs.select("lang", "text").mapInArrow(count, "lang string, phrase string, words int, n long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, min_count: int = 30, max_words: int = 4) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``max_words`` words with ``min_count`` occurrences in a language, and each language's words.

    Needs lang and text; other columns are ignored. A to Z count as lower case. Words end at spaces and tabs, and no phrase
    goes over one of ``.,;:!?`` or a line end. Null texts count as empty, a null lang as ``und``. The first result has
    lang, phrase, words and n, the second lang and total; both are stored tables.
    """
    out = new_run_dir(docs.sparkSession, "phrases")
    counts = stage(_shard_counts(docs, max_words), f"{out}/short-counts")
    candidates = _frequent_somewhere(counts, min_count, f"{out}/short")
    if max_words > 2:
        longer = stage(_shard_counts(docs, max_words, _filter(candidates)), f"{out}/long-counts")
        candidates = candidates.union(_frequent_somewhere(longer, min_count, f"{out}/long"))
    found = _full_counts(docs, max_words, _filter(candidates)).where(F.col("n") >= min_count)
    totals = counts.where("hash is null").groupBy("lang").agg(F.sum("n").alias("total"))
    return stage(found, f"{out}/frequent"), stage(totals, f"{out}/totals")


def collocations(docs: DataFrame, min_count: int = 30, max_words: int = 4, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how closely their parts stick together.

    Returns lang, rank, phrase, a (occurrences), l and r (those of its two parts), n (words of the language) and score. A
    phrase is cut in two where its score, ``floor(2000000 * a / (l + r))``, is lowest, the first such place. A phrase
    goes if a longer one that contains it has at least ``covered`` percent of its occurrences. Ties go to the more
    frequent phrase, then to the one that sorts first by bytes. See ``frequent_phrases`` for texts and odd input; an empty
    table gives no rows.
    """
    counts, totals = frequent_phrases(docs, min_count, max_words)
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    phrases = counts.where("words > 1").withColumnRenamed("n", "a").withColumn("w", F.split("phrase", " "))
    side = lambda name: counts.select("lang", F.col("phrase").alias(f"{name}_text"), F.col("n").alias(name))
    cut = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
           .withColumn("l_text", F.array_join(F.slice("w", 1, F.col("k")), " "))
           .withColumn("r_text", F.array_join(F.slice("w", F.col("k") + 1, F.col("words") - F.col("k")), " "))
           .join(side("l"), ["lang", "l_text"]).join(side("r"), ["lang", "r_text"])
           .withColumn("whole", exact("a") * F.lit(2000000)).withColumn("parts", exact("l") + exact("r"))
           .withColumn("score", F.expr("whole div parts"))
           .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = (phrases.where("words > 2").select("lang", "a", "w", "words")
             .withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
             .withColumn("at", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
             .groupBy("lang", F.array_join(F.slice("w", F.col("at"), F.col("size")), " ").alias("phrase"))
             .agg(F.max("a").alias("longer")))
    kept = (cut.join(inner, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * F.lit(covered)))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = F.desc("score"), F.desc("a"), "phrase"
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    first = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
