"""Plain-Python versions of the write jobs, row by row, for comparison.

They follow the job rules literally on small tables pulled into pandas.
"""

from __future__ import annotations

import csv
import datetime as dt
import json
import math
import re

REASONS = ["short", "bad_country", "unknown_country", "name_exists", "bad_date", "too_long", "key_exists"]


def upload_files(requests):
    """{batch_id: (submitter, file name)}: a batch is one file; missing values take the file's."""
    names, people = {}, {}
    for r in requests.itertuples():
        if r.channel != "driver_upload":
            continue
        if isinstance(r.file_name, str):
            names[r.batch_id] = max(names.get(r.batch_id, r.file_name), r.file_name)
        else:
            names.setdefault(r.batch_id, None)
        if isinstance(r.submitted_by, str):
            people[r.batch_id] = max(people.get(r.batch_id, r.submitted_by), r.submitted_by)
    return {b: (people.get(b), names[b]) for b in names}


def parse_upload(requests):
    """{(batch_id, line_no): fields-dict} for csv files, skipping blank and header lines."""
    out = {}
    seen = set()
    files = upload_files(requests)
    for r in requests.itertuples():
        if r.channel != "driver_upload" or r.request_id in seen:
            continue
        seen.add(r.request_id)
        if not str(files[r.batch_id][1]).endswith(".csv"):
            continue
        fields = [f.strip() for f in next(csv.reader([r.body]), [])] if r.body else []
        if not fields or fields[0].lower() in ("driver_ref", "driver_id"):
            continue
        padded = fields[:5] + [None] * (5 - len(fields[:5]))
        out[(r.batch_id, _line(r.line_no))] = dict(zip(
            ["driver_ref", "given_name", "family_name", "date_of_birth", "country_id"], padded),
            is_short=len(fields) < 5)
    return out


def _line(value):
    """A line number, or None when the request carries none."""
    return None if value is None or (isinstance(value, float) and math.isnan(value)) else int(value)


def as_int(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(_[0-9]+)*", text):
        return None
    return int(text)


def valid_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def line_reasons(lines, stored_names, stored_keys, country_ids):
    """First failing check per line; earlier lines of the same file count."""
    out = {}
    by_batch = {}
    for (batch, line), f in sorted(lines.items(), key=lambda kv: (kv[0][0], kv[0][1] is None, kv[0][1] or 0)):
        by_batch.setdefault(batch, []).append((line, f))
    for batch, rows in by_batch.items():
        names, keys = set(), set()
        for line, f in rows:
            lname = (f["given_name"].lower() if f["given_name"] is not None else None,
                     f["family_name"].lower() if f["family_name"] is not None else None)
            cid = as_int(f["country_id"])
            checks = [
                f["is_short"], cid is None, cid not in country_ids,
                (None not in lname) and (lname in stored_names or lname in names),
                valid_date(f["date_of_birth"]) is None,
                any(len(f[c] or "") > 100 for c in ("driver_ref", "given_name", "family_name")),
                f["driver_ref"] is not None and (f["driver_ref"] in stored_keys or f["driver_ref"] in keys),
            ]
            out[(batch, line)] = next((REASONS[i] for i, bad in enumerate(checks) if bad), None)
            if line is None:
                continue  # a line without a number is never earlier than another
            if None not in lname:
                names.add(lname)
            if f["driver_ref"] is not None:
                keys.add(f["driver_ref"])
    return out


def import_batches(requests, drivers, country_ids, team_logins):
    """Sequential all-or-nothing import; {batch_id: (accepted, n_inserted, first_bad_line)}."""
    lines = parse_upload(requests)
    stored_names = {(g.lower(), f.lower()) for g, f in zip(drivers.given_name, drivers.family_name)}
    stored_keys = set(drivers.driver_ref)
    files = upload_files(requests)
    out = {}
    for batch in sorted(files):
        submitter, name = files[batch]
        mine = {k: v for k, v in lines.items() if k[0] == batch}
        reasons = line_reasons(mine, stored_names, stored_keys, country_ids)
        bad = [line for (b, line), why in reasons.items() if why is not None]
        numbered = sorted(line for line in bad if line is not None)
        ok = submitter in team_logins and str(name).endswith(".csv") and not bad
        out[batch] = (ok, len(mine) if ok else 0, numbered[0] if numbered else None)
        if ok:
            for f in mine.values():
                stored_names.add((f["given_name"].lower(), f["family_name"].lower()))
                stored_keys.add(f["driver_ref"])
    return out


def register_forms(requests, channel, stored_keys, countries, admins):
    """{request_id: (accepted, key)} for form requests taken in request order."""
    out, taken = {}, set(stored_keys)
    seen = set()
    rows = sorted((r for r in requests.itertuples() if r.channel == channel), key=lambda r: r.request_id)
    for r in rows:
        if r.request_id in seen:
            continue
        seen.add(r.request_id)
        try:
            body = json.loads(r.body)
        except ValueError:
            body = None
        ok, key = _check_form(body, channel, countries) if isinstance(body, dict) else (False, None)
        ok = ok and r.submitted_by in admins and key not in taken
        if ok:
            taken.add(key)
        out[r.request_id] = (ok, key if ok else None)
    return out


def _country_ok(body, countries):
    if body.get("country_id") is None:
        return True
    v = body["country_id"]
    if isinstance(v, bool):
        return False
    if isinstance(v, float):
        v = int(v) if v.is_integer() else None
    elif isinstance(v, str):
        v = as_int(v.strip())
    return v is not None and v in countries


def _text_or_absent(body, name):
    return body.get(name) is None or isinstance(body.get(name), str)


def _check_form(body, channel, countries):
    if channel == "constructor_form":
        if not isinstance(body.get("name"), str):
            return False, None
        if not all(_text_or_absent(body, n) for n in ("constructor_ref", "constructor_id", "nationality",
                                                      "wikipedia_url")):
            return False, None
        key = body.get("constructor_ref") or body.get("constructor_id")
        if not key:
            return False, None
        return _country_ok(body, countries), key
    if not all(isinstance(body.get(n), str) for n in ("driver_ref", "given_name", "family_name")):
        return False, None
    if not all(_text_or_absent(body, n) for n in ("driver_id", "nationality")):
        return False, None
    dates = [body.get(n) for n in ("date_of_birth", "dob")]
    if any(v is not None and (not isinstance(v, str) or valid_date(v) is None) for v in dates):
        return False, None
    if all(v is None for v in dates):
        return False, None
    key = body.get("driver_id") or body.get("driver_ref")
    return _country_ok(body, countries), key
