"""Links between nearly parallel vectors, found by refining a graph of near neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollfold.llm.components import components
from rollfold.session import new_run_dir, stage

COSINE = 0.9
LIST = 8  # neighbours kept for each vector
ORDERS = 8  # random orders in which vectors meet before the graph is refined; doubled until the recall holds
BLOCK = 256  # vectors compared with each other at once
AUDIT = 200  # vectors compared with all others to measure recall
AUDIT_SMALL = 1000  # the same among vectors outside large components, of which few may have links
LARGE = 100  # vectors of a large component
RECALL = 0.97


def unit(values, size: int):
    """Vectors of ``size`` numbers, from packed 32-bit floats, scaled to length 1 in double precision."""
    import numpy as np

    v = np.frombuffer(b"".join(values), "f4").reshape(-1, size).astype("f8")
    v /= np.abs(v).max(1, keepdims=True, initial=1e-300)  # squares of very small or large numbers stay finite
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _bytes(column) -> list[bytes]:
    return column.to_pylist()


def _pairs(a, b, cosine):
    import pyarrow as pa

    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(cosine, pa.float64())], ["a", "b", "cosine"])


def _nearest(rows, vectors, count: int):
    """For each vector of one block, its ``count`` nearest others."""
    import numpy as np

    cosine = vectors @ vectors.T
    np.fill_diagonal(cosine, -2)
    k = min(count, len(rows) - 1)
    near = np.argpartition(-cosine, k - 1, 1)[:, :k] if k > 0 else np.zeros((len(rows), 0), int)
    return np.repeat(rows, near.shape[1]), rows[near].ravel(), np.take_along_axis(cosine, near, 1).ravel()


def _first_graph(vectors: DataFrame, size: int, seed: int, orders: int) -> DataFrame:
    """Vectors sorted by the signs of random projections, several times, and compared within blocks."""
    def keyed(batches):
        import numpy as np
        import pyarrow as pa

        planes = np.random.default_rng(seed).normal(size=(size, orders, 24))
        for batch in batches:
            v = unit(_bytes(batch.column("v")), size)
            signs = np.einsum("nd,dok->nok", v, planes) > 0
            place = signs @ (1 << np.arange(24)[::-1])
            for o in range(orders):
                yield pa.record_batch([pa.array(np.full(len(v), o, "i4")), pa.array(place[:, o]), batch.column("row"),
                                       batch.column("v")], ["o", "place", "row", "v"])

    def compare(batches):
        import numpy as np

        for batch in batches:
            for i in range(0, batch.num_rows, BLOCK):
                part = batch.slice(max(0, min(i, batch.num_rows - BLOCK)), BLOCK)
                yield _pairs(*_nearest(np.asarray(part.column("row")), unit(_bytes(part.column("v")), size), LIST))

    order = ["o", "place", "row"]  # ends with the row, so that many equal places still spread over tasks
    return (vectors.mapInArrow(keyed, "o int, place long, row long, v binary").repartitionByRange(*order)
            .sortWithinPartitions(*order).mapInArrow(compare, "a long, b long, cosine double"))


def _shorten(graph: DataFrame, length: int) -> DataFrame:
    """The nearest ``length`` neighbours of each vector, without repeats."""
    rank = F.dense_rank().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    return graph.withColumn("rank", rank).where(F.col("rank") <= length).groupBy("a", "b").agg(F.max("cosine").alias("cosine"))


def _refine(graph: DataFrame, vectors: DataFrame, size: int) -> DataFrame:
    """Compare the neighbours of each vector with each other: each is shown its nearest among them."""
    def meet(batches):
        import numpy as np

        for batch in batches:
            lists = batch.column("near")
            ends, flat = np.asarray(lists.offsets), lists.flatten()
            if not len(flat):
                continue
            rows, v = np.asarray(flat.field("b")), unit(_bytes(flat.field("v")), size)
            ends = ends - ends[0]
            found = [_nearest(rows[i:j], v[i:j], LIST // 2) for i, j in zip(ends[:-1], ends[1:], strict=True) if j - i > 1]
            if found:
                yield _pairs(*map(np.concatenate, zip(*found, strict=True)))

    lists = (graph.join(vectors.withColumnRenamed("row", "b"), "b").groupBy("a")
             .agg(F.collect_list(F.struct("b", "v")).alias("near")))  # at most as many as a list keeps
    return lists.select("near").mapInArrow(meet, "a long, b long, cosine double")


def _missed(vectors: DataFrame, known: DataFrame, size: int, cosine: float, seed: int) -> tuple[DataFrame, float, float]:
    """Links of sampled vectors, found by comparing them with all others, and how many of them lie within components.

    That share is taken for each vector that has links and averaged, so that vectors with many links weigh no more
    than others: first over vectors of all kinds, then over vectors outside large components.
    """
    some = lambda of, n: of.orderBy(F.xxhash64("row", F.lit(seed)), "row").limit(n).collect()
    large = known.groupBy("component").agg(F.count("*").alias("n")).where(F.col("n") >= LARGE)
    inside = known.join(large, "component", "left_semi").select(F.col("node").alias("row"))
    small = some(vectors.join(inside, "row", "left_anti"), AUDIT_SMALL)
    mixed = some(vectors, AUDIT)
    asked = list({r.row: r for r in small + mixed}.values())

    def compare(batches):
        import numpy as np

        rows, own = np.array([r.row for r in asked]), unit([bytes(r.v) for r in asked], size)
        for batch in batches:
            for i in range(0, batch.num_rows, 1024):
                part = batch.slice(i, 1024)
                other, close = np.asarray(part.column("row")), unit(_bytes(part.column("v")), size) @ own.T
                x, y = np.nonzero(close >= cosine)
                new = other[x] != rows[y]
                yield _pairs(rows[y][new], other[x][new], close[x, y][new])

    links = stage(vectors.mapInArrow(compare, "a long, b long, cosine double"), new_run_dir(vectors.sparkSession, "audit"))
    of = lambda c: known.select(F.col("node").alias(c), F.col("component").alias(f"of_{c}"))
    within = F.coalesce((F.col("of_a") == F.col("of_b")).cast("int"), F.lit(0))
    share = dict(links.join(of("a"), "a", "left").join(of("b"), "b", "left").groupBy("a").agg(F.avg(within)).collect())

    def recall(rows):
        linked = [share[r.row] for r in rows if r.row in share]
        return sum(linked) / len(linked) if linked else 1.0

    return links, recall(mixed), recall(small)


def _count_links(vectors: DataFrame, known: DataFrame, size: int, cosine: float) -> DataFrame:
    """Exact number of rows that each vector is linked with in its component, from products of blocks of vectors.

    ``vectors`` has row, v and copies, the number of rows with that vector; a vector's own copies are not counted here.
    """
    sizes = known.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    placed = (known.join(sizes, "component").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .join(vectors, F.col("node") == F.col("row")))
    groups = (placed.groupBy("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
              .agg(F.collect_list(F.struct("row", "own", "copies", "v")).alias("near")))  # two blocks at most

    def count(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            lists = batch.column("near")
            ends, flat = np.asarray(lists.offsets), lists.flatten()
            ends = ends - ends[0]
            rows, own, v = np.asarray(flat.field("row")), np.asarray(flat.field("own")), unit(_bytes(flat.field("v")), size)
            copies, n = np.asarray(flat.field("copies")).astype("f8"), np.zeros(len(rows), "i8")
            for a, b, i, j in zip(ends[:-1], ends[1:], batch.column("i").to_pylist(), batch.column("j").to_pylist(), strict=True):
                linked = v[a:b] @ v[a:b].T >= cosine
                if i == j:
                    np.fill_diagonal(linked, False)
                else:
                    linked &= own[a:b, None] != own[a:b]  # pairs within a block are counted in its own group
                n[a:b] = linked @ copies[a:b]
            yield pa.record_batch([pa.array(rows), pa.array(n)], ["row", "n"])

    return groups.select("i", "j", "near").mapInArrow(count, "row long, n long").groupBy("row").agg(F.sum("n").alias("n_links"))


def link_vectors(table: DataFrame, cosine: float = COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row.

    Vectors are linked where their cosine is at least ``cosine``, whatever their labels. component_id is the
    smallest vec_id reachable by links, and the row that has it is kept.

    The graph of near neighbours is refined until few new links turn up and an audit of sampled vectors against all
    others finds at least 97% of a vector's links within components on average, also among vectors outside large
    components. Otherwise vectors meet in twice as many further random orders, the lists are doubled in length if
    the average over all vectors is too low, and the refinement goes on. Links are then counted exactly within each component, so a vector may have more links than
    its list has room for. Equal vectors are compared as one. Needs vec_id and embedding; other columns are ignored. Vectors that are null, zero, of
    another length than most, or hold null or non-finite numbers link with nothing and are their own component.
    """
    spark = table.sparkSession
    folder = new_run_dir(spark, "near-vectors")
    numbers = F.col("embedding").cast("array<float>")
    sound = F.coalesce(F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists(numbers, lambda x: x != 0), F.lit(False))

    def packed(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            lists = batch.column("e")
            flat, ends = np.asarray(lists.flatten(), "f4"), np.asarray(lists.offsets) - lists.offsets[0].as_py() if len(lists) else [0]
            v = [flat[i:j].tobytes() for i, j in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.record_batch([batch.column("row"), batch.column("vec_id"), pa.array(v, pa.binary())], ["row", "vec_id", "v"])

    rows = stage(table.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
                              F.when(sound, numbers).otherwise(F.array().cast("array<float>")).alias("e"))
                 .mapInArrow(packed, "row long, vec_id long, v binary"), f"{folder}/rows")
    size = rows.where("length(v) > 0").groupBy(F.length("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    alone = rows.select("row", "vec_id")
    if size is None:
        return alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    every, size = rows.where(F.length("v") == size.n).select("row", "v"), size.n // 4
    # Equal vectors are one vector from here on, so copies cost no comparisons.
    distinct = stage(every.groupBy("v").agg(F.min("row").alias("row"), F.count("*").alias("copies")), f"{folder}/distinct")
    vectors = distinct.select("row", "v")

    length, orders, step, before = LIST, ORDERS, 0, -1
    graph = stage(_shorten(_first_graph(vectors, size, 0, orders), length), f"{folder}/graph-0")
    links = graph.where(F.col("cosine") >= cosine)
    while True:
        step += 1
        graph = stage(_shorten(graph.union(_refine(graph, vectors, size)), length), f"{folder}/graph-{step}")
        links = links.union(graph.where(F.col("cosine") >= cosine))
        now = graph.where(F.col("cosine") >= cosine).count()
        if now > 1.02 * before:
            before = now
            continue
        known = components(links)
        audit, overall, outside = _missed(vectors, known, size, cosine, step)
        if min(overall, outside) >= RECALL:
            break
        links, before = links.union(audit), -1
        length = 2 * length if overall < RECALL else length
        graph = graph.union(_first_graph(vectors, size, step, orders))
        orders *= 2

    counts = _count_links(distinct, known, size, cosine)
    of_first = (distinct.join(known.withColumnRenamed("node", "row"), "row", "left").join(counts, "row", "left")
                .select("v", F.coalesce("component", "row").alias("component"),
                        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = alone.join(every.join(of_first, "v").drop("v"), "row", "left").withColumn("component", F.coalesce("component", "row"))
    least = found.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return found.join(least, "component").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))
