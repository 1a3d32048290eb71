"""Topic and index jobs against the same rules applied in plain Python to the raw rows."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from datetime import datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skein.operators import aggregates


def rows_of(folder: str, name: str) -> list[dict]:
    return pq.read_table(str(Path(folder) / f"{name}.parquet")).to_pylist()


def parse_instant(text):
    if not isinstance(text, str) or "T" not in text and " " not in text:
        return None
    try:
        moment = datetime.fromisoformat(text)
    except ValueError:
        return None
    return moment if moment.tzinfo else None


def good_events(folder: str) -> dict:
    """Good app events keyed by (topic, partition, offset)."""
    out = {}
    for r in rows_of(folder, "topic_records"):
        if r["topic"] != "app-events" or r["value"] is None:
            continue
        try:
            v = json.loads(r["value"].decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(v, dict):
            continue
        eid, user, typ, ts = v.get("event_id"), v.get("user"), v.get("type"), parse_instant(v.get("ts"))
        if not (isinstance(eid, int) and not isinstance(eid, bool) and isinstance(user, str) and isinstance(typ, str) and ts):
            continue
        amount = v.get("amount")
        out[(r["topic"], r["partition"], r["offset"])] = {
            "event_id": eid, "user": user, "type": typ, "ts": ts, "ts_text": v["ts"],
            "amount": float(amount) if isinstance(amount, (int, float)) and not isinstance(amount, bool) else None,
        }
    return out


def one_per_event(events: dict) -> list[dict]:
    """One event per event id: the record with the smallest partition, then offset."""
    first = {}
    for key in sorted(events, key=lambda k: (k[1], k[2])):
        first.setdefault(events[key]["event_id"], events[key])
    return list(first.values())


@pytest.fixture(scope="module")
def events(sf01):
    return good_events(sf01)


def utc_naive(ts: datetime) -> datetime:
    return ts.astimezone(timezone.utc).replace(tzinfo=None)


def spark_utc(ts) -> datetime:
    return ts.replace(tzinfo=None) if ts.tzinfo is None else utc_naive(ts)


def test_hot_user_share_matches_python(spark, sf01, events):
    per = Counter((utc_naive(e["ts"]).date(), e["user"]) for e in one_per_event(events))
    day_total = Counter()
    for (day, _), n in per.items():
        day_total[day] += n
    got = {(r.day, r.user_name): (r.events, r.share) for r in aggregates.hot_user_share(spark, sf01).collect()}
    assert got.keys() == per.keys()
    assert all(got[k][0] == n and math.isclose(got[k][1], n / day_total[k[0]]) for k, n in per.items())


def test_approx_users_within_error(spark, sf01, events):
    exact = defaultdict(set)
    for e in events.values():
        exact[(e["type"], utc_naive(e["ts"]).date())].add(e["user"])
    got = {(r.event_type, r.day): r.users_approx for r in aggregates.event_users_approx(spark, sf01).collect()}
    assert got.keys() == exact.keys()
    for key, users in exact.items():
        n = len(users)
        assert abs(got[key] - n) <= (3 if n < 20 else 0.15 * n)


def test_term_frequency_matches_python(spark, sf01):
    best = {}
    for r in rows_of(sf01, "index_docs"):
        k = (r["_index"], r["_id"])
        if k not in best or r["_version"] > best[k]["_version"]:
            best[k] = r
    docs, occ = Counter(), Counter()
    for (index, _), r in best.items():
        try:
            body = json.loads(r["_source"]).get("body") if r["_source"] else None
        except ValueError:
            continue
        if not isinstance(body, str):
            continue
        terms = Counter(t for t in body.lower().split() if t)
        for t, n in terms.items():
            docs[(index, t)] += 1
            occ[(index, t)] += n
    got = {(r._index, r.term): (r.docs, r.occurrences) for r in aggregates.index_term_frequency(spark, sf01).collect()}
    assert got == {k: (docs[k], occ[k]) for k in docs}
