"""File formats: CSV null versus empty, JSON corrupt records, XML text, JSON export."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from skein.sources import files


def test_csv_keeps_null_and_empty_apart(spark, scratch_dir):
    # Made-up request text with quotes, delimiters, line breaks and non-ASCII letters.
    rows = [(1, None, "a,b"), (2, "", 'say "hi"\nbye'), (3, "x", "Ünïcode\r\nline"), (4, "", "")]
    df = spark.createDataFrame(rows, "id long, token string, text string")
    path = os.path.join(scratch_dir, "csv")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, "id BIGINT, token STRING, text STRING")
    got = back.collect()
    assert all(r._corrupt is None for r in got)
    assert sorted((r.id, r.token, r.text) for r in got) == sorted(rows)


def test_json_lines_keep_bad_lines_aside(spark, scratch_dir):
    path = os.path.join(scratch_dir, "json")
    lines = [
        '{"title": "t1", "views": 3, "tags": ["a"]}',
        '{"title": "t2", "views": "7"}',
        '{"title": "t3", "lang": "en"',
        '{"lang": "de"}',
        '{"title": 5}',
        '{"title": "t4"} and more',
        '{"title": "t5", "tags": ["a", 1]}',
        "",
    ]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    got = {r.title or r.lang or r.corrupt: r for r in files.read_json_lines(spark, path, files.INDEX_SOURCE_READ_SCHEMA).collect()}
    assert got["t1"].views == 3 and got["t1"].tags == ["a"] and got["t1"].corrupt is None
    assert got[lines[1]].title is None and got[lines[1]].views is None
    assert got[lines[2]].title is None
    assert got["de"].title is None and got["de"].corrupt is None
    assert all(got[x].corrupt == x and got[x].title is None for x in lines[4:]) and len(got) == len(lines)


def test_xml_round_trip_keeps_special_characters(spark, scratch_dir):
    schema = "_id BIGINT, name STRING, profile STRUCT<city: STRING, age: INT, email: STRING>, orders ARRAY<STRUCT<order_key: BIGINT, total: DOUBLE>>"
    rows = [(1, "A & B <x>", ("Kraśnik \"Nowy\"", 3, None), [(10, 1.5), (11, None)]), (2, None, None, None), (3, "c", ("z", None, None), [])]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch_dir, "xml")
    files.write_xml_docs(df, path)
    got = {r._id: tuple(r) for r in files.xml_doc_summary(files.read_xml(spark, path, "doc", files.XML_DOC_SCHEMA)).collect()}
    assert got[1] == (1, "A & B <x>", 'Kraśnik "Nowy"', 2, 1.5)
    assert got[2] == (2, None, None, 0, None)
    assert got[3][3] == 0


def test_json_export_round_trips(spark, sf001):
    jobs = files.load(spark, sf001, "job_events")
    out = files.json_export(jobs)
    schema_text = out.first().schema
    parsed = out.select(F.from_json("json", jobs.schema).alias("r")).select("r.*")
    assert sorted(map(tuple, parsed.collect()), key=str) == sorted(map(tuple, jobs.collect()), key=str)
    first = json.loads(out.first().json)
    assert set(first) == set(jobs.columns) and schema_text == jobs.schema.json()
