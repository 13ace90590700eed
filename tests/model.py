"""A plain-Python model of the pipeline's row logic, used as the brute-force answer in tests.

It follows the producer's own behaviour: Python's ``json`` module parses
bodies (a repeated name keeps its last value; text after the value is an
error) and serializes messages (``", "`` and ``": "`` separators, escaped
ASCII).
"""

from __future__ import annotations

import json
import math
import re

REQUIRED = [
    "login.uuid", "login.username", "login.sha256", "name.first", "name.last", "gender",
    "location.street.number", "location.street.name", "location.city", "location.state",
    "location.country", "location.postcode", "location.coordinates.latitude",
    "location.coordinates.longitude", "location.timezone.offset", "location.timezone.description",
    "email", "dob.date", "registered.date", "phone", "picture.large", "nat",
]
UUID = re.compile(r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\Z")
_MISSING = object()


def _no_constants(name):
    raise ValueError(name)


def strict_loads(text):
    """The JSON value of ``text``, or _MISSING when it is not exactly one standard JSON value."""
    if text is None:
        return _MISSING
    try:
        return json.loads(text, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return _MISSING


def standing(rows, key="request_id", order="landed_at"):
    best = {}
    for r in rows:
        k = r[key]
        if k not in best or r[order] < best[k][order]:
            best[k] = r
    return list(best.values())


def http_ok(status):
    return status is not None and not (400 <= status <= 599)


def envelope(body):
    """(body_ok, results_kind, n_results, first) of a body."""
    doc = strict_loads(body)
    if doc is _MISSING:
        return False, None, None, _MISSING
    if not isinstance(doc, dict):
        return True, "other", None, _MISSING
    if "results" not in doc:
        return True, "absent", None, _MISSING
    res = doc["results"]
    if res is None:
        return True, "null", None, _MISSING
    if not isinstance(res, list):
        return True, "other", None, _MISSING
    return True, "array", len(res), (res[0] if res else _MISSING)


def get_path(obj, dotted):
    cur = obj
    for part in dotted.split("."):
        if not isinstance(cur, dict) or part not in cur:
            return _MISSING
        cur = cur[part]
    return cur


def complete(profile):
    if not isinstance(profile, dict):
        return False
    if any(get_path(profile, p) is _MISSING for p in REQUIRED):
        return False
    return isinstance(get_path(profile, "dob.date"), str) and isinstance(get_path(profile, "registered.date"), str)


def reason(row):
    if not http_ok(row["status"]):
        return "fetch_error"
    ok, kind, n, first = envelope(row["body"])
    if not ok:
        return "fetch_error"
    if kind != "array" or not n or first is None:
        return "empty_results"
    if not complete(first):
        return "format_error"
    return "accepted"


def json_text(v):
    """Text of a non-string JSON value as Spark writes it: compact, object members sorted."""
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        return repr(v) if not v.is_integer() or abs(v) >= 1e16 else repr(v)
    if isinstance(v, int):
        return str(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False, sort_keys=True)


def leaf(profile, path):
    v = get_path(profile, path)
    if v is None or v is _MISSING:
        return None
    return v if isinstance(v, str) else json_text(v)


def py_text(profile, path):
    return str(get_path(profile, path))


def normalize(profile):
    out = {
        "id": leaf(profile, "login.uuid"),
        "first_name": leaf(profile, "name.first"),
        "last_name": leaf(profile, "name.last"),
        "gender": leaf(profile, "gender"),
        "street": py_text(profile, "location.street.number") + " " + py_text(profile, "location.street.name"),
        "city": leaf(profile, "location.city"),
        "state": leaf(profile, "location.state"),
        "country": leaf(profile, "location.country"),
        "postcode": py_text(profile, "location.postcode"),
        "latitude": leaf(profile, "location.coordinates.latitude"),
        "longitude": leaf(profile, "location.coordinates.longitude"),
        "tz_offset": leaf(profile, "location.timezone.offset"),
        "tz_description": leaf(profile, "location.timezone.description"),
        "email": leaf(profile, "email"),
        "username": leaf(profile, "login.username"),
        "password": leaf(profile, "login.sha256"),
        "dob": leaf(profile, "dob.date")[:10],
        "registered_date": leaf(profile, "registered.date")[:10],
        "phone": leaf(profile, "phone"),
        "picture": leaf(profile, "picture.large"),
        "nationality": leaf(profile, "nat"),
    }
    return out


def message_dict(n):
    return {
        "id": n["id"], "first_name": n["first_name"], "last_name": n["last_name"], "gender": n["gender"],
        "address": {
            "street": n["street"], "city": n["city"], "state": n["state"], "country": n["country"],
            "postcode": n["postcode"],
            "coordinates": {"latitude": n["latitude"], "longitude": n["longitude"]},
            "timezone": {"offset": n["tz_offset"], "description": n["tz_description"]},
        },
        "email": n["email"], "username": n["username"], "password": n["password"], "dob": n["dob"],
        "registered_date": n["registered_date"], "phone": n["phone"], "picture": n["picture"],
        "nationality": n["nationality"],
    }


def encode(n):
    return json.dumps(message_dict(n))


def accepted(rows):
    """{request_id: normalized profile} of the accepted calls."""
    out = {}
    for r in standing(rows):
        if reason(r) == "accepted":
            out[r["request_id"]] = (r, normalize(envelope(r["body"])[3]))
    return out


def address_json(addr):
    """Compact JSON of an address dict with NULL members left out (nested objects kept, possibly {})."""
    if addr is None:
        return None
    def strip(d):
        return {k: (strip(v) if isinstance(v, dict) else v) for k, v in d.items() if v is not None}
    return json.dumps(strip(addr), separators=(",", ":"), ensure_ascii=False)


def is_uuid(key):
    return key is not None and UUID.match(key) is not None


def current_profiles(rows):
    """{id: user row without ingested_at} from landed calls."""
    best = {}
    for rid, (r, n) in accepted(rows).items():
        if not is_uuid(n["id"]):
            continue
        k = n["id"].lower()
        order = (r["fetched_at"], rid)
        if k not in best or order > best[k][0]:
            best[k] = (order, n)
    out = {}
    for k, (_, n) in best.items():
        m = message_dict(n)
        out[k] = {**{f: m[f] for f in m if f != "address"}, "id": k, "address": address_json(m["address"])}
    return out


def nan_safe(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


# ---- topic side -------------------------------------------------------------

FIELDS = ["id", "first_name", "last_name", "gender", "address", "email", "username", "password", "dob",
          "registered_date", "phone", "picture", "nationality"]
ADDRESS = ["street", "city", "state", "country", "postcode", "coordinates", "timezone"]
INNER = {"coordinates": ["latitude", "longitude"], "timezone": ["offset", "description"]}


def utf8(value):
    """(text, valid) of message bytes."""
    if value is None:
        return None, True
    try:
        return bytes(value).decode("utf-8"), True
    except UnicodeDecodeError:
        return None, False


def first_value(text):
    """The first JSON value of ``text``, text after it ignored; _MISSING when there is none."""
    try:
        return json.JSONDecoder(parse_constant=_no_constants).raw_decode(text.lstrip(" \t\n\r"))[0]
    except (ValueError, RecursionError):
        return _MISSING


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return json_text(v)


def decode_text(text):
    """(fields dict, malformed) as the permissive decoder gives them."""
    empty = {f: None for f in FIELDS}
    if text is None or text == "":
        return empty, False
    doc = first_value(text)
    if doc is _MISSING or not isinstance(doc, dict):
        return empty, True
    out = {f: as_text(doc.get(f)) for f in FIELDS if f != "address"}
    addr = doc.get("address")
    malformed = False
    if addr is None:
        out["address"] = None
    elif not isinstance(addr, dict):
        out["address"] = None
        malformed = True
    else:
        a = {}
        for k in ADDRESS:
            v = addr.get(k)
            if k in INNER:
                a[k] = None if v is None else {i: as_text(v.get(i)) for i in INNER[k]}
            else:
                a[k] = as_text(v)
        out["address"] = a
    return out, malformed


def quarantine_reason(value):
    if value is None:
        return "null_value"
    if len(value) == 0:
        return "empty_value"
    text, valid = utf8(value)
    if not valid:
        return "invalid_utf8"
    doc = strict_loads(text)
    if doc is _MISSING:
        return "malformed_json"
    if not isinstance(doc, dict):
        return "not_object"
    if "address" in doc and doc["address"] is not None and not isinstance(doc["address"], dict):
        return "bad_address"
    return None


CONTRACT = {
    "": {f: ("object" if f == "address" else "text") for f in FIELDS},
    "address.": {f: ("object" if f in INNER else "text") for f in ADDRESS},
    "address.coordinates.": {"latitude": "text", "longitude": "text"},
    "address.timezone.": {"offset": "text", "description": "text"},
}


def violations(doc):
    out = []

    def level(obj, prefix):
        spec = CONTRACT[prefix]
        for name, kind in spec.items():
            if name not in obj:
                out.append((prefix + name, "missing"))
            elif obj[name] is None:
                out.append((prefix + name, "null"))
            elif (kind == "object") != isinstance(obj[name], dict) or (kind == "text" and not isinstance(obj[name], str)):
                out.append((prefix + name, "wrong_type"))
        for name in obj:
            if name not in spec:
                out.append((prefix + name, "extra"))

    level(doc, "")
    addr = doc.get("address")
    if isinstance(addr, dict):
        level(addr, "address.")
        for inner in INNER:
            if isinstance(addr.get(inner), dict):
                level(addr[inner], f"address.{inner}.")
    return out
