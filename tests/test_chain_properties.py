"""Threshold chains equal a plain sequential loop for any times and chunking."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pulsegrid.functions.sequence import threshold_chain


def brute(times, gap, strict):
    out, last = [], None
    for t in sorted(set(times)):
        if last is None or (t - last > gap if strict else t - last >= gap):
            out.append(t)
            last = t
    return out


series = st.lists(st.integers(min_value=0, max_value=2_000), min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=series, b=series, gap=st.integers(min_value=1, max_value=300),
       width=st.integers(min_value=7, max_value=900), strict=st.booleans())
def test_chain_equals_loop(spark, a, b, gap, width, strict):
    rows = [("a", t) for t in a] + [("b", t) for t in b]
    df = spark.createDataFrame(rows, "k string, t long")
    got = threshold_chain(df, ["k"], "t", gap, strict=strict, chunk_width=width).collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r.k, []).append((r.t, r.prev_t))
    for key, times in (("a", a), ("b", b)):
        want = brute(times, gap, strict)
        chain = sorted(by_key.get(key, []))
        assert [t for t, _ in chain] == want
        assert [p for _, p in chain] == [None] + want[:-1]


def test_chain_crosses_small_batches(spark):
    times = [i * i % 997 for i in range(400)]
    df = spark.createDataFrame([("a", t) for t in times] + [("b", t + 5) for t in times], "k string, t long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = threshold_chain(df, ["k"], "t", 12, chunk_width=50).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = brute(times, 12, True)
    assert sorted((r.k, r.t) for r in got) == [("a", t) for t in want] + [("b", t + 5) for t in want]


def python_inputs(plan):
    """Schemas of the rows that the Python steps of a logical plan read."""
    children = plan.children()
    if plan.nodeName().startswith("MapIn"):
        yield children.apply(0).schema().simpleString()
    for i in range(children.size()):
        yield from python_inputs(children.apply(i))


def test_chain_hands_python_single_elements(spark):
    """Arrow batches are bounded in rows, so a row must not hold a whole chunk."""
    df = spark.createDataFrame([("a", 1)], "k string, t long")
    inputs = list(python_inputs(threshold_chain(df, ["k"], "t", 5)._jdf.queryExecution().optimizedPlan()))
    assert len(inputs) == 2 and not any("array<" in schema for schema in inputs)
