"""A plain-Python reading of the payload rules, used as a brute-force check.

It decodes bodies with the standard ``json`` module (repeated keys and NaN
rejected through its hooks) and applies the load and reject rules row by row.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

MIN_EPOCH, MAX_EPOCH = -62135596800, 253402300799
INT64 = (-(2 ** 63), 2 ** 63 - 1)
ABSENT = object()

FIELDS = [
    ("city_name", "name", "string"), ("country", "sys.country", "string"),
    ("latitude", "coord.lat", "double"), ("longitude", "coord.lon", "double"),
    ("timezone", "timezone", "bigint"), ("temperature", "main.temp", "double"),
    ("feels_like", "main.feels_like", "double"), ("temp_min", "main.temp_min", "double"),
    ("temp_max", "main.temp_max", "double"), ("pressure", "main.pressure", "integer"),
    ("sea_level", "main.sea_level", "integer?"), ("grnd_level", "main.grnd_level", "integer?"),
    ("humidity", "main.humidity", "integer"), ("visibility", "visibility", "integer?"),
    ("cloud_percentage", "clouds.all", "integer"), ("wind_speed", "wind.speed", "double"),
    ("wind_degree", "wind.deg", "integer"), ("weather_id", "weather.0.id", "integer"),
    ("weather_main", "weather.0.main", "string"),
    ("weather_description", "weather.0.description", "string"),
    ("weather_icon", "weather.0.icon", "string"), ("observation_time", "dt", "epoch"),
    ("sunrise", "sys.sunrise", "epoch"), ("sunset", "sys.sunset", "epoch"),
]


class Invalid(Exception):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Invalid("repeated key")
    return dict(pairs)


def _no_constants(name):
    raise Invalid(name)


def strict_object(body):
    if body is None:
        return None
    try:
        value = json.loads(body, object_pairs_hook=_no_dups, parse_constant=_no_constants)
    except (ValueError, Invalid):
        return None
    return value if isinstance(value, dict) else None


def lookup(doc, path):
    cur = doc
    for part in path.split("."):
        if part.isdigit():
            if not isinstance(cur, list) or len(cur) <= int(part):
                return ABSENT
            cur = cur[int(part)]
        else:
            if not isinstance(cur, dict) or part not in cur:
                return ABSENT
            cur = cur[part]
    return cur


def to_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if INT64[0] <= v <= INT64[1] else None
    if isinstance(v, float):
        if v != v or v in (float("inf"), float("-inf")):
            return None
        n = int(v)
        return n if INT64[0] <= n <= INT64[1] else None
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?\d+\s*", v):
        n = int(v)
        return n if INT64[0] <= n <= INT64[1] else None
    return None


def to_float(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return None
    return None


def to_str(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def classify(http_status, body):
    """(reason or None, staging values by column or None)."""
    if http_status != 200 or body is None:
        return "fetch_failed", None
    doc = strict_object(body)
    if doc is None:
        return "not_json", None
    values = {name: lookup(doc, path) for name, path, _ in FIELDS}
    kinds = {name: kind for name, _, kind in FIELDS}
    if any(values[n] is ABSENT for n, k in kinds.items() if k != "integer?"):
        return "missing_field", None
    ints = [n for n, k in kinds.items() if k.startswith("integer")]
    if any(values[n] is None for n in ints):
        return "null_value", None
    if any(values[n] is not ABSENT and to_int(values[n]) is None for n in ints):
        return "bad_integer", None
    for n, k in kinds.items():
        if k == "epoch" and values[n] is not None:
            f = to_float(values[n])
            if f is not None and not (MIN_EPOCH <= f <= MAX_EPOCH):
                return "time_out_of_range", None
    row = {}
    for n, k in kinds.items():
        v = values[n]
        if k == "integer?":
            row[n] = 0 if v is ABSENT else to_int(v)
        elif k == "integer":
            row[n] = to_int(v)
        elif k == "bigint":
            row[n] = to_int(v) if v is not None else None
        elif k == "double":
            row[n] = to_float(v)
        elif k == "string":
            row[n] = to_str(v)
        else:
            s = to_int(v) if v is not None else None
            row[n] = (datetime.fromtimestamp(s, timezone.utc).replace(tzinfo=None)
                      if s is not None else None)
    return None, row
