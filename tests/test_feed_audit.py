"""Feed audits against SQL and against a plain-Python reading of each record."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict
from datetime import timedelta, timezone

import pytest

from spokeline import schemas as S
from spokeline.operators import feed_audit as audit
from spokeline.plans import feed_audit as jobs
from tests import feed_reference as ref
from tests.oracle import assert_same


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_offset_gaps_match_sql(spark, folder):
    assert_same(jobs.feed_offset_gaps(spark, folder), folder, jobs.FEED_OFFSET_GAPS_SQL)


def test_duplicates_match_sql(spark, folder):
    assert_same(jobs.duplicate_feed_messages(spark, folder), folder, jobs.DUPLICATE_FEED_MESSAGES_SQL)


def test_offset_gaps_across_buckets(spark):
    # Made-up offsets that straddle offset buckets.
    size = audit.OFFSET_BUCKET
    offsets = [1, 2, 5, size - 1, size + 3, 3 * size + 1, 3 * size + 2]
    df = spark.createDataFrame([(None, "t", 0, o, None) for o in offsets], S.MESSAGE)
    got = sorted(tuple(r) for r in audit.offset_gaps(df).collect())
    want = sorted(("t", 0, a, b - a - 1) for a, b in zip(offsets, offsets[1:]) if b > a + 1)
    assert got == want


def _kind_ok(v, kind: str) -> bool:
    if v is None:
        return True
    if kind == "integer":
        return isinstance(v, int) and not isinstance(v, bool)
    if kind == "number":
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    if kind == "boolean":
        return isinstance(v, bool)
    if kind == "text":
        return isinstance(v, str)
    if kind == "object":
        return isinstance(v, dict)
    if kind == "text_array":
        return isinstance(v, list) and all(x is None or isinstance(x, str) for x in v)
    return isinstance(v, dict) and all(x is None or isinstance(x, str) for x in v.values())


def expected_reason(rec: dict) -> str | None:
    if rec["value"] is None:
        return "empty"
    try:
        doc = json.loads(bytes(rec["value"]).decode("utf-8"))
    except ValueError:
        return "invalid_json"
    if not isinstance(doc, dict):
        return "invalid_json"
    data = doc.get("data")
    sts = data.get("stations") if isinstance(data, dict) else None
    if not isinstance(sts, list) or not sts:
        return "no_stations"
    kinds = audit._kinds(S.STATUS_STATION if rec["topic"] == S.STATUS_TOPIC else S.INFO_STATION)
    if (set(doc) - {"data", "last_updated", "ttl", "version"} or set(data) - {"stations"}
            or any(isinstance(st, dict) and set(st) - set(kinds) for st in sts)):
        return "unknown_field"
    if not all(_kind_ok(doc.get(k), kind) for k, kind in audit.ENVELOPE_KINDS.items()):
        return "wrong_type"
    for st in sts:
        if st is None:
            continue
        if not isinstance(st, dict) or not all(_kind_ok(st.get(k), kind) for k, kind in kinds.items()):
            return "wrong_type"
    return None


def test_dead_letters_match_plain_parsing(spark, folder):
    got = Counter((r.topic, r.partition, r.offset, r.reason)
                  for r in jobs.feed_dead_letters(spark, folder).collect())
    want = Counter()
    for rec in ref.records(folder):
        reason = expected_reason(rec)
        if reason:
            want[(rec["topic"], rec["partition"], rec["offset"], reason)] += 1
    assert got == want


def test_dead_letter_reasons_on_made_up_records(spark):
    # Made-up feed records, one per failure reason, plus one clean record.
    ok_station = {"station_id": "s", "num_bikes_available": 3, "legacy_id": "7"}
    docs = {
        "clean": {"data": {"stations": [ok_station]}, "last_updated": 1, "ttl": 5, "version": "2.3"},
        "invalid": "{\"data\": ",
        "array": [1, 2],
        "nostations": {"data": {"stations": []}},
        "nulldata": {"data": None},
        "unknown": {"data": {"stations": [dict(ok_station, extra=1)]}},
        "wrongtype": {"data": {"stations": [dict(ok_station, num_bikes_available="3")]}},
        "wrongenvelope": {"data": {"stations": [ok_station]}, "ttl": 1.5},
    }
    rows = []
    for i, (name, doc) in enumerate(docs.items()):
        text = doc if isinstance(doc, str) else json.dumps(doc)
        rows.append((text.encode(), S.STATUS_TOPIC, 0, i, None))
    rows.append((None, S.STATUS_TOPIC, 0, 99, None))
    got = {r.offset: r.reason for r in audit.dead_letters(spark.createDataFrame(rows, S.MESSAGE)).collect()}
    assert got == {1: "invalid_json", 2: "invalid_json", 3: "no_stations", 4: "no_stations",
                   5: "unknown_field", 6: "wrong_type", 7: "wrong_type", 99: "empty"}


def test_delivery_lag_matches_plain_reading(spark, folder):
    recs = ref.records(folder)
    by_part = defaultdict(list)
    for r in recs:
        by_part[(r["topic"], r["partition"])].append(r)
    late = set()
    for part in by_part.values():
        part.sort(key=lambda r: r["offset"])
        best = None
        for r in part:
            if best is not None and r["timestamp"] < best - timedelta(seconds=30):
                late.add((r["topic"], r["partition"], r["offset"]))
            best = r["timestamp"] if best is None else max(best, r["timestamp"])
    cells = defaultdict(lambda: [0, [], 0])
    for r in recs:
        ts = r["timestamp"].astimezone(timezone.utc).replace(tzinfo=None)
        key = (r["topic"], ts.replace(minute=0, second=0, microsecond=0))
        cell = cells[key]
        cell[0] += 1
        try:
            doc = json.loads(bytes(r["value"]).decode()) if r["value"] is not None else None
        except ValueError:
            doc = None
        lu = doc.get("last_updated") if isinstance(doc, dict) else None
        if isinstance(lu, int) and not isinstance(lu, bool):
            cell[1].append((ts - ref.EPOCH).total_seconds() - lu)
        cell[2] += (r["topic"], r["partition"], r["offset"]) in late
    got = {(r.topic, r.hour): r for r in jobs.feed_delivery_lag(spark, folder).collect()}
    assert set(got) == set(cells)
    for key, (n, lags, n_late) in cells.items():
        row = got[key]
        assert row.records == n and row.late_records == n_late
        if lags:
            assert row.avg_lag_seconds == pytest.approx(sum(lags) / len(lags))
            assert row.max_lag_seconds == pytest.approx(max(lags))
        else:
            assert row.avg_lag_seconds is None


def test_late_records_follow_the_partition_watermark(spark, folder):
    recs = [r for r in ref.records(folder) if r["topic"] == S.STATUS_TOPIC]
    by_part = defaultdict(list)
    for r in recs:
        by_part[r["partition"]].append(r)
    want = set()
    for part in by_part.values():
        part.sort(key=lambda r: r["offset"])
        best = None
        for r in part:
            t = ref._ntz(r["timestamp"])
            if best is not None and ref._window_start(r["timestamp"]) + timedelta(minutes=10) <= best - timedelta(seconds=30):
                want.add((r["partition"], r["offset"]))
            best = t if best is None else max(best, t)
    got = {(r.partition, r.offset) for r in jobs.late_feed_records(spark, folder).collect()}
    assert got == want


def test_late_record_made_up(spark):
    # Made-up partition: the third record belongs to a window that closed two records earlier.
    from datetime import datetime, timezone
    rows = [(None, S.STATUS_TOPIC, 0, i, datetime.fromisoformat(t).replace(tzinfo=timezone.utc))
            for i, t in enumerate(["2024-06-25T00:01:00", "2024-06-25T00:10:40", "2024-06-25T00:05:00",
                                   "2024-06-25T00:10:50"])]
    got = [r.offset for r in audit.late_status_records(spark.createDataFrame(rows, S.MESSAGE)).collect()]
    assert got == [2]


def test_clean_records_are_the_rest(spark, folder):
    messages = spark.read.parquet(os.path.join(folder, "feed_messages.parquet"))
    bad = {(r.topic, r.partition, r.offset) for r in audit.dead_letters(messages).collect()}
    good = {(r.topic, r.partition, r.offset) for r in audit.clean_records(messages).collect()}
    everything = {(r.topic, r.partition, r.offset) for r in messages.collect()}
    assert good | bad == everything and not good & bad
