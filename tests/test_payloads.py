"""Payload jobs against a plain-Python reading of the same documents.

The Python side decodes each body with the json module, one document at a
time, and states the rules directly; the Spark jobs must agree row for row.
"""

import datetime as dt
import json
import math
from collections import Counter

import pytest

from flightlake import catalog
from flightlake.operators import snapshots
from flightlake.schemas import WIRE_FIELDS
from tests.conftest import data_dir
from tests.helpers import norm, rows_of_spark

IDX = {n: i for i, n in enumerate(WIRE_FIELDS)}


def payload_rows(root):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(f"SELECT payload_id, landed_ts, body FROM read_parquet('{root}/payloads.parquet')").fetchall()
    return [(pid, ts.astimezone(dt.timezone.utc).replace(tzinfo=None), body) for pid, ts, body in rows]


def parse(body):
    try:
        return json.loads(body)
    except ValueError:
        return None


def issue(doc):
    if doc is None:
        return "unparseable"
    if not isinstance(doc, dict):
        return "not_object"
    states = doc.get("states")
    if states is not None and not (isinstance(states, list) and all(isinstance(v, list) for v in states)):
        return "bad_states"
    if not states:
        return "no_states"
    t = doc.get("time")
    if t is None or isinstance(t, bool) or not isinstance(t, (int, float)) or t == 0:
        return "no_time"
    return None


def at(vec, name):
    i = IDX[name]
    return vec[i] if i < len(vec) else None


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def number(v):
    if v is None or isinstance(v, (bool, list, dict)):
        return None
    try:
        return float(v)
    except ValueError:
        return None


def whole(v):
    d = number(v)
    if d is None or math.isnan(d) or math.isinf(d) or d != math.floor(d):
        return None
    return int(d)


def coord(v):
    d = number(v)
    return None if d is None or math.isnan(d) else d


def flag(v):
    return v if isinstance(v, bool) else None


def stamp(t, landed):
    if t is None or t == 0:
        return landed
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=t)


def expected_bronze(rows):
    out = []
    for pid, landed, body in rows:
        doc = parse(body)
        if issue(doc) not in (None, "no_states", "no_time"):
            continue
        t = number(doc.get("time"))
        ts = stamp(t, landed)
        for vec in doc.get("states") or []:
            cs = text(at(vec, "callsign"))
            out.append(
                (
                    text(at(vec, "icao24")),
                    cs.strip() if cs is not None else None,
                    text(at(vec, "origin_country")),
                    whole(at(vec, "time_position")),
                    whole(at(vec, "last_contact")),
                    coord(at(vec, "longitude")),
                    coord(at(vec, "latitude")),
                    number(at(vec, "baro_altitude")),
                    flag(at(vec, "on_ground")),
                    number(at(vec, "velocity")),
                    number(at(vec, "true_track")),
                    number(at(vec, "vertical_rate")),
                    number(at(vec, "geo_altitude")),
                    text(at(vec, "squawk")),
                    flag(at(vec, "spi")),
                    whole(at(vec, "position_source")),
                    whole(t),
                    ts,
                    ts.date(),
                    ts.hour,
                )
            )
    return Counter(tuple(norm(x) for x in r) for r in out)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def root(request):
    return f"{data_dir()}/{request.param}"


def test_ingest_matches_plain_decoding(spark, root):
    got = Counter(rows_of_spark(catalog.ingest_snapshots(spark, root)))
    assert got == expected_bronze(payload_rows(root))


def test_snapshot_profile(spark, root):
    want = set()
    for pid, _, body in payload_rows(root):
        doc = parse(body)
        if not isinstance(doc, dict):
            continue
        states = doc.get("states") if issue(doc) != "bad_states" else []
        states = states or []
        t = whole(doc.get("time"))
        iso = "?" if not t else dt.datetime.fromtimestamp(t, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S+00:00")
        with_pos = [v for v in states if coord(at(v, "latitude")) is not None]
        air = [v for v in with_pos if flag(at(v, "on_ground")) is not True]
        want.add((pid, t, iso, len(states), len(with_pos), len(air)))
    got = set(rows_of_spark(snapshots.snapshot_profile(catalog.read_payloads(spark, root))))
    assert got == want


def test_snapshot_top_countries(spark, root):
    want = set()
    for pid, _, body in payload_rows(root):
        doc = parse(body)
        if issue(doc) not in (None, "no_time"):
            continue
        counts, first = Counter(), {}
        for i, v in enumerate(doc["states"]):
            if coord(at(v, "latitude")) is None:
                continue
            c = text(at(v, "origin_country"))
            counts[c] += 1
            first.setdefault(c, i)
        ranked = sorted(counts, key=lambda c: (-counts[c], first[c]))[:5]
        want |= {(pid, r + 1, c, counts[c]) for r, c in enumerate(ranked)}
    got = set(rows_of_spark(snapshots.snapshot_top_countries(catalog.read_payloads(spark, root))))
    assert got == want


def test_snapshot_airborne_sample(spark, root):
    want = set()
    for pid, _, body in payload_rows(root):
        doc = parse(body)
        if issue(doc) not in (None, "no_time"):
            continue
        picked = [
            (i, v)
            for i, v in enumerate(doc["states"])
            if coord(at(v, "latitude")) is not None and flag(at(v, "on_ground")) is not True
        ][:5]
        for i, v in picked:
            cs = text(at(v, "callsign"))
            country = text(at(v, "origin_country"))
            alt, vel = number(at(v, "baro_altitude")), number(at(v, "velocity"))
            want.add(
                norm(
                    (
                        pid,
                        i,
                        text(at(v, "icao24")),
                        (cs.strip() if cs is not None else "")[:8],
                        (country if country is not None else "None")[:13],
                        None if alt is None else float(round(alt)),
                        None if vel is None else round(vel * 3.6, 1),
                    )
                )
            )
    got = set(rows_of_spark(snapshots.snapshot_airborne_sample(catalog.read_payloads(spark, root))))
    assert got == want


def test_snapshot_first_record(spark, root):
    want = {}
    for pid, _, body in payload_rows(root):
        doc = parse(body)
        if not isinstance(doc, dict) or issue(doc) == "bad_states" or not doc.get("states"):
            continue
        vec = doc["states"][0]
        rec = {n: at(vec, n) for n in WIRE_FIELDS}
        cs = rec["callsign"]
        rec["callsign"] = None if cs is None else text(cs).strip()
        want[pid] = rec
    got = {r.payload_id: json.loads(r.record) for r in snapshots.snapshot_first_record(catalog.read_payloads(spark, root)).collect()}
    assert got == want
    for r in snapshots.snapshot_first_record(catalog.read_payloads(spark, root)).collect():
        assert list(json.loads(r.record)) == list(WIRE_FIELDS)


def test_stream_collection_summary_restart(spark, root, tmp_path):
    from flightlake.streaming import jobs as streams

    want = set()
    for pid, landed, body in payload_rows(root):
        doc = parse(body)
        if not isinstance(doc, dict) or issue(doc) == "bad_states" or not doc.get("states"):
            continue
        t = number(doc.get("time"))
        air = sum(1 for v in doc["states"] if flag(at(v, "on_ground")) is False)
        want.add(norm((pid, stamp(t, landed), len(doc["states"]), air)))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for _ in range(2):
        streams.collection_summary_stream(spark, streams.payload_stream(spark, root), out, ckpt)
        got = rows_of_spark(spark.read.parquet(out).select("payload_id", "ingestion_ts", "vectors", "airborne"))
        assert len(got) == len(want) and set(got) == want


def test_archive_round_trip(spark, root):
    want = Counter(body.replace("\r", " ").replace("\n", " ") for _, _, body in payload_rows(root))
    got = Counter(r.line for r in catalog.archive_snapshots(spark, root).collect())
    assert got == want
