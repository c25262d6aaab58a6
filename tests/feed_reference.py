"""Brute-force feed parsing in plain Python, to check the Spark feed jobs.

Reads the records with pyarrow, parses each value with ``json`` and applies
the typing rules one field at a time: integer fields take JSON integers,
double fields any number, booleans true/false, and string fields take text
(other JSON values become their JSON text, as Spark's parser does).
"""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

from spokeline import schemas as S

EPOCH = datetime(1970, 1, 1)
INT_KINDS = ("IntegerType", "LongType")


def records(folder: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, "feed_messages.parquet")).to_pylist()


def _typed(v, kind: str):
    if v is None:
        return None
    if kind in INT_KINDS:
        return v if isinstance(v, int) and not isinstance(v, bool) else None
    if kind == "DoubleType":
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    if kind == "BooleanType":
        return v if isinstance(v, bool) else None
    if kind == "StringType":
        return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
    return v


def stations(rec: dict, station_schema) -> list[dict]:
    """Typed station objects of one record, with the document's last_updated."""
    if rec["value"] is None:
        return []
    try:
        doc = json.loads(bytes(rec["value"]).decode("utf-8"))
    except ValueError:
        return []
    if not isinstance(doc, dict):
        return []
    data = doc.get("data")
    sts = data.get("stations") if isinstance(data, dict) else None
    if not isinstance(sts, list):
        return []
    lu = _typed(doc.get("last_updated"), "LongType")
    out = []
    for st in sts:
        if not isinstance(st, dict):
            out.append({f.name: None for f in station_schema.fields} | {"_lu": lu})
            continue
        row = {f.name: _typed(st.get(f.name), type(f.dataType).__name__) for f in station_schema.fields}
        row["_lu"] = lu
        out.append(row)
    return out


def _ntz(ts: datetime) -> datetime:
    return ts.astimezone(timezone.utc).replace(tzinfo=None)


def _window_start(ts: datetime, minutes: int = 10) -> datetime:
    t = _ntz(ts)
    return t - timedelta(minutes=t.minute % minutes, seconds=t.second, microseconds=t.microsecond)


def _epoch(s):
    return None if s is None else EPOCH + timedelta(seconds=s)


def _as_long(text):
    try:
        return int(text.strip()) if text is not None else None
    except ValueError:
        return None


def landed_status(folder: str, closed_only: bool = True) -> Counter:
    recs = [r for r in records(folder) if r["topic"] == S.STATUS_TOPIC]
    groups: dict = {}
    for r in recs:
        ws = _window_start(r["timestamp"])
        day = _ntz(r["timestamp"]).date()
        for st in stations(r, S.STATUS_STATION):
            key = (ws, day) + tuple(st[f] for f in S.STATUS_FIELDS)
            lu, lr = groups.get(key, (None, None))
            cand_lu, cand_lr = st["_lu"], st["last_reported"]
            lu = cand_lu if lu is None else (lu if cand_lu is None else max(lu, cand_lu))
            lr = cand_lr if lr is None else (lr if cand_lr is None else max(lr, cand_lr))
            groups[key] = (lu, lr)
    limit = max(_ntz(r["timestamp"]) for r in recs) - timedelta(seconds=30) if recs else None
    out = Counter()
    for key, (lu, lr) in groups.items():
        ws, day = key[0], key[1]
        if closed_only and not ws + timedelta(minutes=10) <= limit:
            continue
        f = dict(zip(S.STATUS_FIELDS, key[2:]))
        out[(ws, f["station_id"], _as_long(f["legacy_id"]), f["num_ebikes_available"],
             f["num_bikes_available"], f["num_bikes_disabled"], f["is_installed"], f["is_returning"],
             f["is_renting"], f["eightd_has_available_keys"], f["num_docks_available"],
             f["num_docks_disabled"], f["num_scooters_available"], f["num_scooters_unavailable"],
             _epoch(lr), _epoch(lu), day)] += 1
    return out


def landed_info(folder: str) -> Counter:
    recs = [r for r in records(folder) if r["topic"] == S.INFO_TOPIC]
    groups: dict = {}
    for r in recs:
        ws = _window_start(r["timestamp"])
        day = _ntz(r["timestamp"]).date()
        for st in stations(r, S.INFO_STATION_NARROW):
            key = (ws, st["station_id"], st["lon"], st["lat"], st["name"], st["region_id"],
                   st["capacity"], day)
            lu = groups.get(key)
            c = st["_lu"]
            groups[key] = c if lu is None else (lu if c is None else max(lu, c))
    limit = max(_ntz(r["timestamp"]) for r in recs) - timedelta(seconds=30) if recs else None
    out = Counter()
    for (ws, sid, lon, lat, name, region, cap, day), lu in groups.items():
        if ws + timedelta(minutes=10) <= limit:
            out[(ws, sid, lon, lat, name, region if region is not None else "-1", cap,
                 _epoch(lu), day)] += 1
    return out
