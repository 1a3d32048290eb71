"""Joins, null rules, de-duplication and the bucketed range operators against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from skein.operators import intervals, relational, windows

LEFT = [(1, "a", 10), (2, "a", 10), (3, "b", None), (4, None, 5)]
RIGHT = [(1, "a", 1), (2, None, 2), (3, "c", 3)]
SCHEMA = "id int, k string, v int"


def test_not_in_is_empty_when_the_other_side_has_a_null(spark):
    left, right = spark.createDataFrame(LEFT, SCHEMA), spark.createDataFrame(RIGHT, SCHEMA)
    assert relational.not_in(left, "k", right, "k").count() == 0
    no_null = right.where("k IS NOT NULL")
    assert sorted(r.k for r in relational.not_in(left, "k", no_null, "k").collect()) == ["b"]


def test_not_in_matches_sql(spark):
    left, right = spark.createDataFrame(LEFT, SCHEMA), spark.createDataFrame(RIGHT, SCHEMA).where("k IS NOT NULL")
    want = spark.sql("SELECT * FROM {l} WHERE k NOT IN (SELECT k FROM {r})", l=left, r=right)
    assert sorted(relational.not_in(left, "k", right, "k").collect()) == sorted(want.collect())


def test_anti_join_ignores_null_keys(spark):
    left, right = spark.createDataFrame(LEFT, SCHEMA), spark.createDataFrame(RIGHT, SCHEMA)
    kept = left.join(right.select("k").where("k IS NOT NULL"), "k", "left_anti")
    assert sorted(r.id for r in kept.collect()) == [3, 4]


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], SCHEMA)
    left = spark.createDataFrame(LEFT, SCHEMA)
    assert relational.not_in(left, "k", empty, "k").count() == 3
    assert relational.dedupe_by_key(empty, ["k"], ["v"]).count() == 0


def test_dedupe_by_key_takes_the_first_and_is_stable(spark):
    rows = [(1, 5, "b"), (1, 5, "a"), (1, 7, "z"), (2, None, "q"), (2, 3, "r")]
    df = spark.createDataFrame(rows, "k int, t int, x string")
    got = sorted(map(tuple, relational.dedupe_by_key(df, ["k"], ["t"]).collect()))
    # A null orders first, as SQL's ascending order puts nulls first.
    assert got == [(1, 5, "a"), (2, None, "q")]
    assert got == sorted(map(tuple, relational.dedupe_by_key(df.repartition(3), ["k"], ["t"]).collect()))


def test_key_prefixes(spark):
    df = spark.createDataFrame([("node1:3000_12",), ("a_b_c",), ("plain",)], "s string")
    got = {r.s: r.p for r in df.select("s", relational.key_prefixes(F.col("s")).alias("p")).collect()}
    assert got == {"node1:3000_12": ["node1:3000"], "a_b_c": ["a", "a_b"], "plain": []}


def brute_pairs(intervals):
    out = set()
    for k1, i1, s1, e1 in intervals:
        for k2, i2, s2, e2 in intervals:
            if k1 == k2 and i1 < i2 and max(s1, s2) < min(e1, e2):
                out.add((k1, i1, i2, max(s1, s2), min(e1, e2)))
    return out


def test_overlapping_pairs_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for n in range(300):
        start = rng.randrange(0, 10_000)
        length = rng.choice([0, 1, 5, 50, 400, 3_000])
        rows.append((rng.choice("xyz"), f"job{n:04d}", start, start + length))
    df = spark.createDataFrame(rows, "key string, item string, s long, e long")
    got = {tuple(r) for r in intervals.overlapping_pairs(df, "key", "item", "s", "e").collect()}
    assert got == brute_pairs(rows)


def test_count_in_trailing_range_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.choice("ab"), rng.randrange(0, 5_000)) for _ in range(400)]
    rows += [("a", 1_000), ("a", 1_000), ("a", 1_100)]
    df = spark.createDataFrame(rows, "key string, t long")
    got = sorted((r.key, r.t, r.in_range) for r in windows.count_in_trailing_range(df, "key", "t", 100).collect())
    want = sorted((k, t, sum(1 for k2, t2 in rows if k2 == k and t - 100 <= t2 <= t)) for k, t in rows)
    assert got == want


def test_join_broadcast_checks_the_size(spark):
    fact = spark.range(100).withColumnRenamed("id", "k")
    dim = spark.range(10).withColumnRenamed("id", "k").withColumn("v", F.col("k") * 2)
    small = relational.join_broadcast(fact, dim, "k")
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = relational.join_broadcast(fact, dim, "k", max_rows=5)
        assert "BroadcastHashJoin" not in large._jdf.queryExecution().executedPlan().toString()
        assert large.count() == 10
        wide = relational.join_broadcast(fact, dim.withColumn("text", F.repeat(F.lit("x"), 1000)), "k", max_bytes=5000)
        assert "BroadcastHashJoin" not in wide._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_stratified_sample_stays_within_bounds(spark, sf01):
    jobs = relational.load(spark, sf01, "job_events")
    sample = relational.job_stratified_sample(spark, sf01)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, relational.job_stratified_sample(spark, sf01).collect()))
    totals = {r.s: r.n for r in jobs.groupBy(relational.status().alias("s")).agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = {r.stratum: r.n for r in sample.groupBy("stratum").agg(F.count(F.lit(1)).alias("n")).collect()}
    for stratum, f in relational.SAMPLE_FRACTIONS.items():
        n = totals.get(stratum, 0)
        bound = 4 * (n * f * (1 - f)) ** 0.5 + 1
        assert abs(kept.get(stratum, 0) - f * n) <= bound
    assert set(kept) <= set(relational.SAMPLE_FRACTIONS)


def test_variables_explode_handles_bad_lists(spark):
    rows = [(1, '[{"name": "a", "value": "x"}, {"name": "b", "value": "y"}]'), (2, "[]"), (3, None), (4, '[{"name": "a"')]
    df = spark.createDataFrame(rows, "request_id long, variables string")
    parsed = relational.variable_list(F.col("variables"))
    out = df.select("request_id", F.posexplode_outer(parsed).alias("pos", "var"))
    got = sorted((r.request_id, r.pos, r.var.name if r.var else None) for r in out.collect())
    assert got == [(1, 0, "a"), (1, 1, "b"), (2, None, None), (3, None, None), (4, None, None)]


def test_request_dedup_is_idempotent(spark, sf01):
    once = relational.request_dedup(spark, sf01)
    assert once.count() == once.select("request_id").distinct().count()
    twice = relational.dedupe_by_key(once, ["request_id"], ["sent_at"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_chunked_positions_match_whole_key_windows(spark):
    from pyspark.sql import Window

    rng = random.Random(11)
    rows = [(rng.choice(["hot"] * 6 + ["a", "b", None]), rng.randrange(0, 50), rng.randrange(0, 1000), rng.randrange(0, 9)) for _ in range(600)]
    df = spark.createDataFrame(rows, "k string, t long, id long, v long").withColumn("chunk", F.floor(F.col("t") / 7))
    pos = windows.chunked_positions(df, "k", "chunk", ["t", "id", "v"], sums=("v",))
    w = Window.partitionBy("k").orderBy("t", "id", "v")
    want = df.select(
        "k", "t", "id", "v",
        F.row_number().over(w).alias("pos"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
        F.ntile(4).over(w).alias("q"),
        F.avg("v").over(w.rowsBetween(-4, 0)).alias("mov"),
        F.lag("id").over(w).alias("prev"),
    )
    back = windows.at_offset(pos, "k", ["_run_v"], -5, "b_")
    prev = windows.at_offset(back, "k", ["id"], -1, "p_")
    got = prev.select(
        "k", "t", "id", "v", F.col("_pos").alias("pos"), F.col("_run_v").alias("run"),
        windows.ntile_of(F.col("_pos"), F.col("_n"), 4).alias("q"),
        ((F.col("_run_v") - F.coalesce("b__run_v", F.lit(0))) / F.least(F.col("_pos"), F.lit(5))).alias("mov"),
        F.col("p_id").alias("prev"),
    )
    def norm(frame):
        return sorted((tuple(r[:-2]) + (round(r[-2], 9), r[-1]) for r in frame.collect()), key=str)

    assert norm(got) == norm(want)


def test_ntile_matches_spark_for_small_groups(spark):
    from pyspark.sql import Window

    for n in range(1, 12):
        df = spark.range(n).withColumn("k", F.lit(1))
        w = Window.partitionBy("k").orderBy("id")
        want = [r.q for r in df.select(F.ntile(4).over(w).alias("q")).orderBy("id").collect()]
        got = [r.q for r in df.select(windows.ntile_of(F.col("id") + 1, F.lit(n), 4).alias("q")).orderBy("id").collect()]
        assert got == want, n


def test_equi_join_strategies_and_null_safe_keys(spark):
    left, right = spark.createDataFrame(LEFT, SCHEMA), spark.createDataFrame(RIGHT, SCHEMA).withColumnRenamed("v", "w")
    for strategy, op in (("merge", "SortMergeJoin"), ("shuffle_hash", "ShuffledHashJoin"), ("broadcast", "BroadcastHashJoin")):
        joined = relational.equi_join(left, right.drop("id"), ["k"], strategy=strategy)
        assert op in joined._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.id, r.k, r.w) for r in joined.collect()) == [(1, "a", 1), (2, "a", 1)]
    safe = relational.equi_join(left, right.drop("id"), ["k"], null_safe=True)
    assert sorted((r.id, r.w) for r in safe.collect()) == [(1, 1), (2, 1), (4, 2)]
    assert "NestedLoop" not in safe._jdf.queryExecution().executedPlan().toString()


def test_duration_ranks_match_whole_user_windows(spark, sf01):
    from pyspark.sql import Window

    jobs = windows._finished_with_take(spark, sf01)
    by_take = Window.partitionBy("user_name").orderBy(F.col("take_time").desc())
    full = Window.partitionBy("user_name").orderBy(F.col("take_time").desc(), "job_id", "event_time")
    want = jobs.select(
        "user_name", "job_id", "take_time", F.rank().over(by_take), F.dense_rank().over(by_take),
        F.percent_rank().over(by_take), F.ntile(4).over(full),
    )
    got = windows.user_job_duration_rank(spark, sf01)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_time_chunks_split_busy_buckets_and_keep_positions(spark):
    from pyspark.sql import Window

    rng = random.Random(23)
    rows = [(rng.choice(["hot"] * 8 + ["a", None]), rng.randrange(0, 1_000), rng.randrange(0, 99)) for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, t long, id long")
    chunked = windows.time_chunks(df, "k", "t", 200, target_rows=7)
    per_chunk = chunked.groupBy("k", "_chunk").count().collect()
    assert max(r["count"] for r in per_chunk) <= 40
    assert len(per_chunk) > 50
    pos = windows.chunked_positions(chunked, "k", "_chunk", ["t", "id"])
    want = df.select("k", "t", "id", F.row_number().over(Window.partitionBy("k").orderBy("t", "id")).alias("p"))
    assert sorted(((r.k, r.t, r.id, r._pos) for r in pos.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_gaps_and_totals_do_not_depend_on_the_number_of_ranges(spark, sf001):
    def rows(fn, parts):
        # Tiny partitions would be merged by adaptive execution; keep them apart.
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            return sorted(map(tuple, fn(spark, sf001).collect()), key=str)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    for fn in (windows.user_job_gaps, windows.user_running_job_count):
        assert rows(fn, 1) == rows(fn, 37)


def test_trailing_range_with_tiny_slices_and_null_keys(spark):
    rng = random.Random(29)
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.randrange(0, 3_000)) for _ in range(300)] + [("a", 500)] * 4
    df = spark.createDataFrame(rows, "key string, t long")
    got = sorted(((r.key, r.t, r.in_range) for r in windows.count_in_trailing_range(df, "key", "t", 100, chunk_rows=3).collect()), key=str)
    want = sorted(((k, t, sum(1 for k2, t2 in rows if k2 == k and t - 100 <= t2 <= t)) for k, t in rows), key=str)
    assert got == want


def test_positions_in_range_chunks_split_one_large_group(spark):
    from pyspark.sql import Window

    rows = [("hot", i % 7, i) for i in range(900)] + [("cold", 1, i) for i in range(5)] + [(None, 2, 1)]
    df = spark.createDataFrame(rows, "k string, a long, b long").repartition(6)
    # Tiny partitions would be merged by adaptive execution; keep them apart to see the split.
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        chunked = windows.range_chunks(df, "k", ["a", "b"])
        assert chunked.where("k = 'hot'").select("_chunk").distinct().count() > 3
        pos = windows.chunked_positions(chunked, "k", "_chunk", ["a", "b"])
        got = sorted(((r.k, r.a, r.b, r._pos) for r in pos.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = df.select("k", "a", "b", F.row_number().over(Window.partitionBy("k").orderBy("a", "b")).alias("p"))
    assert got == sorted(map(tuple, want.collect()), key=str)
