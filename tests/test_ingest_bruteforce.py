"""Record validation and time parsing against a plain-Python restatement of the rules, on real records."""

import datetime
import os
import re
import zoneinfo

import pyarrow.parquet as pq
import pytest

from sessionbars.operators import ingest
from sessionbars.sources import tables

FIELDS = ["time", "open", "high", "low", "close", "volume", "trades"]
LABELS = {"time": "timestamp", "open": "open", "high": "high", "low": "low", "close": "close/last",
          "volume": "volume", "trades": "trades_count"}
SYN = {"time": ["datetime", "date_time", "timestamp", "time", "date"], "open": ["open", "o"], "high": ["high", "h"],
       "low": ["low", "l"], "close": ["close", "last", "c"], "volume": ["volume", "vol", "v"],
       "trades": ["#_of_trades"]}
NUM = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
LOCAL = [re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\s+([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?"),
         re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s+([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?"),
         re.compile(r"([0-9]{4})([0-9]{2})([0-9]{2})\s+([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?")]


def positions(header):
    norm = [h.strip().lower().replace(" ", "_") for h in header]
    pos = {}
    for f in FIELDS:
        for s in SYN[f]:
            hits = [i for i, h in enumerate(norm) if h == s]
            if hits:
                pos[f] = hits[-1]
                break
    return pos


def number(t):
    if not NUM.fullmatch(t):
        return None
    v = float(t)
    return v if v == v and abs(v) != float("inf") else None


def parse_time(t, zone):
    """(kind, ts) with ts None for a nonexistent or invalid-zone local time."""
    if re.fullmatch(r"[0-9]+", t):
        v = int(t)
        return ("epoch", v) if v <= 253402300799 else ("bad", None)
    for k, rx in enumerate(LOCAL):
        m = rx.fullmatch(t)
        if m:
            g = [int(x) if x is not None else 0 for x in m.groups()]
            y, mo, d = (g[0], g[1], g[2]) if k != 1 else (g[2], g[0], g[1])
            try:
                naive = datetime.datetime(y, mo, d, g[3], g[4], g[5])
            except ValueError:
                return ("bad", None)
            try:
                tz = zoneinfo.ZoneInfo(zone)
            except Exception:
                return ("local", None)
            aware = naive.replace(tzinfo=tz, fold=0)
            back = aware.astimezone(datetime.timezone.utc).astimezone(tz).replace(tzinfo=None)
            if back != naive:
                return ("local", None)
            return ("local", int(aware.timestamp()))
    return ("bad", None)


def expected(load, cells, zones):
    pos = positions(load["header"])
    raw = {f: (cells[pos[f]] if pos[f] < len(cells) else None) for f in FIELDS}
    t = {f: (raw[f].strip() if raw[f] is not None else "") for f in FIELDS}
    for f in FIELDS:
        if t[f] == "":
            return ("reject", f"missing {LABELS[f]}")
    kind, ts = parse_time(t["time"], load["input_timezone"] if load["input_timezone"] in zones else "Invalid/Zone")
    if kind == "bad":
        return ("reject", "bad timestamp")
    vals = {f: number(t[f]) for f in FIELDS[1:]}
    for f in FIELDS[1:]:
        if vals[f] is None:
            return ("reject", f"bad {LABELS[f]}")
    vol, trades = int(vals["volume"]), int(vals["trades"])
    if vol < 0:
        return ("reject", "volume must be >= 0")
    if trades < 0:
        return ("reject", "trades_count must be >= 0")
    if vals["high"] < vals["low"]:
        return ("reject", "high must be >= low")
    return ("accept", (ts, vals["open"], vals["high"], vals["low"], vals["close"], vol, trades))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_validation_matches_plain_python(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    loads = {r["load_id"]: r for r in pq.read_table(os.path.join(base, "bar_loads.parquet")).to_pylist()}
    records = pq.read_table(os.path.join(base, "load_rows.parquet")).to_pylist()
    chk = ingest.LoadChecks(spark, tables.bar_loads(spark, base), tables.load_rows(spark, base))
    zones = set(chk.zones)
    want_acc, want_rej = {}, {}
    for r in records:
        load = loads[r["load_id"]]
        if len(positions(load["header"])) < len(FIELDS):
            continue
        verdict, value = expected(load, r["cells"], zones)
        key = (r["load_id"], r["line"])
        (want_acc if verdict == "accept" else want_rej)[key] = value
    got_acc = {(r.load_id, r.line): (r.ts_utc, r.open, r.high, r.low, r.close, r.volume, r.trades_count)
               for r in chk.accepted.collect()}
    got_rej = {(r.load_id, r.line): r.reason for r in chk.rejects.collect()}
    assert got_rej == want_rej
    assert got_acc == want_acc
