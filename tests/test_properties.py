"""Properties of the keys and merges over generated inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from bandstand.operators.keys import serial_key
from bandstand.operators.merges import insert_if_absent, upsert_columns, upsert_last_wins

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# rows of (key, order, value); few keys so batches collide, values may be NULL
ROWS = st.lists(
    st.tuples(st.integers(0, 4), st.integers(0, 50), st.one_of(st.none(), st.sampled_from(["free", "paid", "x"]))),
    max_size=25,
)
SCHEMA = "k int, o int, v string"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _frame(spark, rows):
    # the order must be total, so the row position breaks ties
    return spark.createDataFrame([(k, o * 100 + i, v) for i, (k, o, v) in enumerate(rows)], SCHEMA)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3)), min_size=1, max_size=60), st.integers(1, 6))
def test_serial_key_equals_a_global_row_number(spark, pairs, parts):
    df = spark.createDataFrame([(a, b, i) for i, (a, b) in enumerate(pairs)], "a int, b int, i int").repartition(parts)
    got = {r.i: r.id for r in serial_key(df, ["a", "b", "i"], "id", num_partitions=parts).collect()}
    want = {r.i: r.rn for r in df.select("i", F.row_number().over(Window.orderBy("a", "b", "i")).alias("rn")).collect()}
    assert got == want


@SETTINGS
@given(ROWS, ROWS)
def test_two_ordered_batches_equal_one(spark, first, second):
    a = _frame(spark, first)
    b = _frame(spark, second).withColumn("o", F.col("o") + 10_000)  # the second batch comes later
    empty = spark.createDataFrame([], "k int, v string")
    for merge in (upsert_last_wins, insert_if_absent):
        stepwise = merge(merge(empty, a, ["k"], ["o"]), b, ["k"], ["o"])
        at_once = merge(empty, a.unionByName(b), ["k"], ["o"])
        assert _rows(stepwise) == _rows(at_once)
    users = spark.createDataFrame([], "k int, name string, v string")
    named_a, named_b = (x.withColumn("name", F.concat(F.lit("n"), F.col("o").cast("string"))) for x in (a, b))
    step = upsert_columns(upsert_columns(users, named_a, ["k"], ["v"], ["o"]), named_b, ["k"], ["v"], ["o"])
    once = upsert_columns(users, named_a.unionByName(named_b), ["k"], ["v"], ["o"])
    assert _rows(step) == _rows(once)


@SETTINGS
@given(ROWS, st.integers(1, 5))
def test_merges_are_idempotent_and_ignore_partitioning(spark, rows, parts):
    batch = _frame(spark, rows)
    empty = spark.createDataFrame([], "k int, v string")
    for merge in (upsert_last_wins, insert_if_absent):
        once = merge(empty, batch, ["k"], ["o"]).checkpoint()
        assert _rows(merge(once, batch, ["k"], ["o"])) == _rows(once)
        assert _rows(merge(empty, batch.repartition(parts), ["k"], ["o"])) == _rows(once)
