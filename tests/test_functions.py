"""Scalar-function jobs against the same rules in plain Python."""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from datetime import timezone
from pathlib import Path

import pyarrow.parquet as pq


def rows_of(folder: str, name: str) -> list[dict]:
    return pq.read_table(str(Path(folder) / f"{name}.parquet")).to_pylist()


def test_request_dedup_matches_python(spark, sf01):
    from skein.operators import relational

    first = {}
    for r in rows_of(sf01, "instructions"):
        if r["request_id"] not in first or r["sent_at"] < first[r["request_id"]]:
            first[r["request_id"]] = r["sent_at"]
    got = {r.request_id: r.sent_at for r in relational.request_dedup(spark, sf01).collect()}
    assert {k: v.replace(tzinfo=None) for k, v in got.items()} == {k: v.astimezone(timezone.utc).replace(tzinfo=None) for k, v in first.items()}


def test_variables_explode_matches_python(spark, sf01):
    from skein.operators import relational

    want = []
    for r in rows_of(sf01, "instructions"):
        try:
            items = json.loads(r["variables"]) if r["variables"] is not None else None
        except ValueError:
            items = None
        if isinstance(items, list) and items and all(isinstance(x, dict) for x in items):
            want += [(r["request_id"], i, x.get("name"), x.get("value")) for i, x in enumerate(items)]
        else:
            want.append((r["request_id"], None, None, None))
    got = [tuple(r) for r in relational.variables_explode(spark, sf01).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_job_history_matches_python(spark, sf01):
    from skein.streaming import merge

    best, records = {}, {}
    for r in rows_of(sf01, "job_events"):
        key = tuple(sorted((k, str(v)) for k, v in r.items()))
        records.setdefault(r["job_id"], set()).add(key)
        s = r["job_status"].strip().upper()
        rank = (1 if s in ("FINISH", "ERROR") else 0, r["event_time"])
        if r["job_id"] not in best or rank > best[r["job_id"]][0]:
            best[r["job_id"]] = (rank, s)
    got = {r.job_id: (r.status, r.n_records) for r in merge.job_status_merge(spark, sf01).collect()}
    assert got == {j: (b[1], len(records[j])) for j, b in best.items()}


def test_status_pivot_unpivots_to_grouped_counts(spark, sf01):
    from skein.operators import aggregates
    from skein.records import engine_of, final_records, status

    wide = aggregates.status_pivot_by_engine(spark, sf01)
    back = {(r.engine_info, r.status): r.jobs for r in aggregates.status_unpivot(wide).collect()}
    finals = final_records(aggregates.load(spark, sf01, "job_events"))
    grouped = {(r.e, r.s): r.n for r in finals.groupBy(engine_of().alias("e"), status().alias("s")).count().withColumnRenamed("count", "n").collect()}
    engines = {e for e, _ in grouped}
    assert back == {(e, s): grouped.get((e, s), 0) for e in engines for s in ("FINISH", "ERROR")}


def test_xpath_reads_values_from_xml_text(spark):
    from pyspark.sql import functions as F

    # Made-up document text for the test.
    df = spark.createDataFrame([("<doc id='7'><name>A &amp; B</name><order key='1'/><order key='2'/></doc>",)], "x string")
    row = df.select(
        F.xpath_string("x", F.lit("/doc/name")).alias("name"),
        F.xpath_long("x", F.lit("/doc/@id")).alias("id"),
        F.xpath("x", F.lit("/doc/order/@key")).alias("keys"),
    ).first()
    assert (row.name, row.id, row.keys) == ("A & B", 7, ["1", "2"])


def test_json_fields_keep_their_written_type(spark):
    from skein.functions.json_values import is_object, json_field, json_value
    from skein.operators.relational import variable_list

    texts = ['{"n": 3, "s": "x", "d": 1.5}', '{"n": "3", "s": 5, "d": "1.5"}', '{"n": 3.5, "s": true, "d": 2}', '{"n": 3} more', '{"n": 3}, {}', "[3]", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").withColumn("v", json_value("t"))
    got = df.select(json_field("v", "$.n", "bigint"), json_field("v", "$.s", "string"), json_field("v", "$.d", "double"), is_object("v")).collect()
    nothing = (None, None, None, False)
    assert list(map(tuple, got)) == [(3, "x", 1.5, True), (None, None, None, True), (None, None, 2.0, True), *[nothing] * 5]

    lists = ['[{"name": "a", "value": "1"}, {"name": "b"}]', '[{"name": "a", "value": 5}]', '{"name": "a", "value": "1"}', "[1]", "[]", '[{"name": "a"}', None]
    df = spark.createDataFrame([(t,) for t in lists], "t string")
    assert [r[0] for r in df.select(variable_list(df.t)).collect()] == [[("a", "1"), ("b", None)], None, None, None, [], None, None]
