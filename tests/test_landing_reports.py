"""Notification and landing reports against plain Python over the shared tables."""

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict
from urllib.parse import unquote_plus

import pyarrow.parquet as pq
import pytest

from ledgerlake.contracts import BY_NAME
from ledgerlake.plans import landing


def _decoded(base):
    out = []
    for e in pq.read_table(f"{base}/arrival_events.parquet").to_pylist():
        try:
            body = json.loads(e["body"])
        except ValueError:
            continue
        records = body.get("Records") if isinstance(body, dict) else None
        if not isinstance(records, list):
            continue
        for i, r in enumerate(records, start=1):
            raw = (((r or {}).get("s3") or {}).get("object") or {}).get("key")
            if raw is None:
                continue
            # A key with a malformed escape stays as it was.
            if re.search(r"%(?![0-9A-Fa-f]{2})", raw):
                key = raw
            else:
                try:
                    key = unquote_plus(raw, errors="strict")
                except UnicodeDecodeError:
                    key = raw
            if not key.startswith("landing/"):
                continue
            try:
                when = dt.datetime.fromisoformat(r.get("eventTime", "").replace("Z", "+00:00"))
                when = when.astimezone(dt.timezone.utc).replace(tzinfo=None)
            except (ValueError, TypeError, AttributeError):
                when = None
            out.append({"event_seq": e["event_seq"], "record_no": i, "key": key, "event_time": when,
                        "received_at": e["received_at"], "body": e["body"]})
    return out


@pytest.fixture(scope="module")
def decoded(sf01):
    return _decoded(sf01)


def test_event_decode(spark, sf01, decoded):
    got = sorted((r.event_seq, r.record_no, r.key) for r in landing.event_decode(spark, sf01).collect())
    assert got == sorted((d["event_seq"], d["record_no"], d["key"]) for d in decoded)


def test_delivery_lag(spark, sf01, decoded):
    per_day = defaultdict(list)
    for d in decoded:
        if d["event_time"] is not None:
            per_day[d["received_at"].date()].append(
                math.floor((d["received_at"] - d["event_time"]).total_seconds()))
    expected = {day: (len(v), sum(1 for x in v if x > 3600), max(v)) for day, v in per_day.items()}
    got = {r.delivery_date: (r.records, r.late_records, r.max_lag_seconds)
           for r in landing.event_delivery_lag(spark, sf01).collect()}
    assert got == expected


def test_duplicate_deliveries(spark, sf01, decoded):
    bodies = Counter(e["body"] for e in pq.read_table(f"{sf01}/arrival_events.parquet").to_pylist())
    per_key = defaultdict(list)
    for d in decoded:
        per_key[d["key"]].append(d)
    expected = {k: (len(v), len({d["event_seq"] for d in v}), sum(1 for d in v if bodies[d["body"]] > 1))
                for k, v in per_key.items() if len(v) > 1}
    got = {r.key: (r.reports, r.events, r.identical_bodies)
           for r in landing.duplicate_delivery_report(spark, sf01).collect()}
    assert got == expected


@pytest.fixture(scope="module")
def gated(spark, sf01):
    routes = {r.path: r for r in landing.file_route(spark, sf01).collect()}
    verdicts = {r.path: r for r in landing.file_gate(spark, sf01).collect()}
    files = {f["path"]: f for f in pq.read_table(f"{sf01}/landing_files.parquet").to_pylist()}
    return routes, verdicts, files


def test_rejected_file_report(spark, sf01, gated):
    _, verdicts, files = gated
    expected = defaultdict(lambda: [0, 0])
    for p, v in verdicts.items():
        if not v.valid:
            for e in v.errors:
                expected[(v.entity, e)][0] += 1
                expected[(v.entity, e)][1] += files[p]["size"]
    got = {(r.entity, r.error): [r.files, r.bytes] for r in landing.rejected_file_report(spark, sf01).collect()}
    assert got == dict(expected)


def test_daily_completeness(spark, sf01, gated):
    routes, verdicts, files = gated
    days = [f["modified_at"].date() for f in files.values()]
    lo, hi = min(days), max(days)
    expected = {}
    d = lo
    while d <= hi:
        for entity in BY_NAME:
            acc = sum(1 for p, r in routes.items() if r.valid and r.kept and verdicts[p].entity == entity
                      and files[p]["modified_at"].date() == d)
            rej = sum(1 for p, v in verdicts.items() if not v.valid and v.entity == entity
                      and files[p]["modified_at"].date() == d)
            expected[(d, entity)] = (acc, rej, acc > 0)
        d += dt.timedelta(days=1)
    got = {(r.upload_date, r.entity): (r.accepted_files, r.rejected_files, r.complete)
           for r in landing.landing_daily_completeness(spark, sf01).collect()}
    assert got == expected


def test_header_layouts_and_schema_checks(spark, sf01, gated):
    _, verdicts, files = gated
    import csv
    import io

    layouts = defaultdict(list)
    checks = {}
    for p, v in verdicts.items():
        if not v.valid:
            continue
        header = next(csv.reader(io.StringIO(files[p]["content"].decode("utf-8-sig"), newline="")))
        layouts[(v.entity, ",".join(header))].append(files[p]["modified_at"])
        expected = set(BY_NAME[v.entity].names)
        checks[p] = (sorted(expected - set(header)), sorted(set(header) - expected))
    got = {(r.entity, r.header): (r.file_count, r.first_seen, r.last_seen)
           for r in landing.header_layouts(spark, sf01).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in layouts.items()}
    got_checks = {r.path: (list(r.missing), list(r.extra)) for r in landing.schema_check_files(spark, sf01).collect()}
    assert got_checks == checks
