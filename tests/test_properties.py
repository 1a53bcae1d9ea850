"""Properties on generated rows: masks round-trip, and the one-shuffle priority pick equals the folded upserts."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rollfold.functions.mask import decode_mask, mask_from_names
from rollfold.operators.mutate import fold_upsert, latest_by_priority, merge_upsert

PATTERN = [f"c{i}" for i in range(12)]


@given(st.sets(st.sampled_from(PATTERN)))
def test_mask_round_trip(kept):
    ordered = [c for c in PATTERN if c in kept]
    assert decode_mask(mask_from_names(PATTERN, ordered), PATTERN) == ordered


keys = st.sampled_from(["a", "b", "c", None])
measure = st.one_of(st.none(), st.integers(-5, 5))
frame = st.dictionaries(keys, measure, max_size=4)


def brute_upsert(target, delta):
    out = dict(target)
    out.update(delta)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(frame, min_size=1, max_size=3))
def test_priority_pick_equals_fold(spark, sources):
    schema = "k string, m long"
    frames = [spark.createDataFrame(list(s.items()), schema) for s in sources]
    empty = spark.createDataFrame([], schema)
    folded = fold_upsert(empty, [(f, ["k"]) for f in frames], ["m"], loose_text=False)
    union = None
    for i, f in enumerate(frames):
        f = f.selectExpr("k", "m", f"{i} AS p")
        union = f if union is None else union.unionByName(f)
    fast = latest_by_priority(union, ["k"], ["m"], "p")
    want = {}
    for s in sources:
        want = brute_upsert(want, s)
    key = lambda r: (r[0] is None, r[0] or "")
    assert sorted((tuple(r) for r in folded.collect()), key=key) == sorted(want.items(), key=key)
    assert sorted((tuple(r) for r in fast.collect()), key=key) == sorted(want.items(), key=key)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(frame, frame)
def test_upsert_matches_brute_force(spark, target, delta):
    schema = "k string, m long"
    got = merge_upsert(spark.createDataFrame(list(target.items()), schema),
                       spark.createDataFrame(list(delta.items()), schema), ["k"], ["m"], loose_text=False)
    key = lambda r: (r[0] is None, r[0] or "")
    assert sorted((tuple(r) for r in got.collect()), key=key) == sorted(brute_upsert(target, delta).items(), key=key)
