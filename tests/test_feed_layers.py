"""Feed layers, the field registry and the audit of landed rows, against plain Python over the same records."""

from __future__ import annotations

import json
import os
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from spokeline import schemas as S
from spokeline.config import new_work_dir
from spokeline.operators import feed_audit as audit
from spokeline.plans import feed_audit as audits
from tests import feed_reference as ref

NINE = datetime(2024, 6, 25, 9, 50)


def made_up_records() -> list[tuple]:
    """Records as a log could hold them, made up for these tests: copies in other hours, late ones, and broken or deep documents."""
    out = []

    def add(topic, minutes, document, partition=0):
        value = document if isinstance(document, (bytes, type(None))) else json.dumps(document).encode()
        out.append((value and bytearray(value), topic, partition, len(out), NINE + timedelta(minutes=minutes)))

    def status(minutes, **bikes):
        add(S.STATUS_TOPIC, minutes, {"last_updated": 1, "data": {"stations": [
            {"station_id": k, "num_bikes_available": v} for k, v in bikes.items()]}})

    def info(minutes, **names):
        add(S.INFO_TOPIC, minutes, {"data": {"stations": [{"station_id": k, "name": v} for k, v in names.items()]}}, 1)

    status(5, a=3, b=0)
    info(0, a="Old name", b=None)
    status(20, a=5, b=0)
    status(8, a=5, b=0)  # the same payload, an hour earlier but later in the log
    info(1, a="New name")
    info(70, a="Old name", b=None)  # a copy that may not bring the old name back
    status(65, a="text", c=1)
    add(S.STATUS_TOPIC, 12, None)
    add(S.STATUS_TOPIC, 13, b'{"data": {"stations": [')
    add(S.STATUS_TOPIC, 14, {"data": None, "extra": {"Deep": [[{"x.y": [1, None, "s", True, {"z": 1.5}]}]]}})
    add(S.STATUS_TOPIC, 15, b"[1, 2]")
    add(S.STATUS_TOPIC, 15, b'{"ttl": 5} trailing')
    deep: object = 1
    for _ in range(12):
        deep = {"k": [deep]}
    add(S.INFO_TOPIC, 16, {"data": {"stations": [{"rental_uris": {"ios": "x", "new": deep}, "other": 1}], "odd": {"name": 1}}})
    return out


def land(spark, folder: str, records: list[tuple]) -> None:
    spark.createDataFrame(records, S.MESSAGE).coalesce(1).write.mode("append").parquet(os.path.join(folder, "feed_messages.parquet"))


def in_batches(spark, records: list[tuple], job, cuts: list[int]) -> list:
    """The job's last result after it ran once for each slice of the records, restarted from its checkpoint each time."""
    folder, work = new_work_dir(spark, "log"), new_work_dir(spark, "layers")
    for first, last in zip([0, *cuts], [*cuts, len(records)]):
        land(spark, folder, records[first:last])
        job(spark, folder, work)
    return sorted(map(tuple, job(spark, folder, work).collect()), key=str)  # a run without new records changes nothing


def plain_gold(records: list[dict]) -> list[tuple]:
    first = {}
    for r in records:
        if r["value"] is not None:
            key, place = (r["topic"], bytes(r["value"])), (r["timestamp"], r["partition"], r["offset"])
            first[key] = min(first.get(key, (place, r)), (place, r), key=lambda x: x[0])
    names, polls = {}, defaultdict(list)
    for place, r in sorted(first.values(), key=lambda x: x[0]):
        schema = S.STATUS_STATION if r["topic"] == S.STATUS_TOPIC else S.INFO_STATION
        for st in ref.stations(r, schema):
            sid = st["station_id"]
            if sid is not None and r["topic"] == S.STATUS_TOPIC:
                polls[sid, ref._ntz(r["timestamp"]).replace(minute=0, second=0, microsecond=0)].append(st["num_bikes_available"])
            elif sid is not None:
                old = names.get(sid)
                names[sid] = max(old, (place, st["name"] is not None, st["name"])) if old and old[0] == place else (
                    place, st["name"] is not None, st["name"])
    out = []
    for (sid, hour), bikes in polls.items():
        known = [b for b in bikes if b is not None]
        out.append((sid, hour, len(bikes), sum(known) / len(known) if known else None, min(known, default=None),
                    known.count(0), names[sid][2] if sid in names else None))
    return sorted(out, key=str)


def as_dicts(records: list[tuple]) -> list[dict]:
    return [dict(zip(S.MESSAGE.fieldNames(), r)) for r in records]


KINDS = {bool: "boolean", int: "number", float: "number", str: "string", type(None): "null", dict: "object", list: "array"}


def plain_fields(records: list[dict]) -> dict:
    found = defaultdict(list)
    for r in records:
        try:
            document = json.loads(bytes(r["value"]).decode()) if r["value"] is not None else None
        except ValueError:
            continue
        seen = set()

        def walk(value, path, keys):
            if path:
                seen.add((path, KINDS[type(value)], keys))
            for k, v in value.items() if isinstance(value, dict) else ():
                walk(v, f"{path}.{k}" if path else k, (*keys, k))
            for v in value if isinstance(value, list) else ():
                walk(v, f"{path}[]", keys)

        if isinstance(document, dict):
            walk(document, "", ())
        fields = S.STATUS_FIELDS if r["topic"] == S.STATUS_TOPIC else S.INFO_FIELDS
        for path, kind, keys in seen:
            known = keys[0] in ("data", "last_updated", "ttl", "version")
            if keys[0] == "data" and len(keys) > 1:
                known = keys[1] == "stations" and (len(keys) == 2 or keys[2] in fields)
            found[r["topic"], path, kind, known].append(ref._ntz(r["timestamp"]))
    return {(topic, path, kind): (len(at), min(at), max(at), known) for (topic, path, kind, known), at in found.items()}


@pytest.mark.parametrize("cuts", [[], [2, 9]], ids=["one run", "three runs"])
def test_fields_of_any_depth(spark, cuts):
    records = made_up_records()
    got = in_batches(spark, records, audits.feed_schema_registry, cuts)
    assert {r[:3]: r[3:] for r in got} == plain_fields(as_dicts(records))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_fields_of_whole_feeds(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    got = {(r.topic, r.path, r.json_type): (r.records, r.first_seen, r.last_seen, r.declared)
           for r in audits.feed_schema_registry(spark, folder).collect()}
    assert got == plain_fields(ref.records(folder))


def test_audit_of_the_landed_table_adds_up(spark, sf001):
    odd = audits.landed_status_audit(spark, sf001).where(
        F.col("landed") != F.col("expected") - F.col("missing") + F.col("unexpected") + F.col("repeated"))
    assert odd.count() == 0
