"""Row-at-a-time Python models of the record rules, for tests."""

from __future__ import annotations

import json
import re
from decimal import Decimal, InvalidOperation

PLAIN = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
Q18 = Decimal("1e-18")


def _reject_constant(name):
    raise ValueError(name)


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate field")
    return dict(pairs)


def key_model(topic, key):
    if key is None:
        return None
    if topic == "fleet.metrics.legacy":
        return bytes(key).decode("utf-8", errors="replace")
    try:
        v = json.loads(bytes(key).decode("utf-8"))
    except ValueError:
        return None
    return v if isinstance(v, str) else None


def _measure(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, Decimal):
        d = v
    elif isinstance(v, str) and PLAIN.match(v):
        try:
            d = Decimal(v)
        except InvalidOperation:
            return None
    else:
        return None
    if not d.is_finite() or abs(d) >= Decimal("1e20"):
        return None
    return d.quantize(Q18)


def payload_model(value):
    """(cpu, ram) or None when the payload is invalid."""
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"), parse_float=Decimal, parse_int=Decimal,
                         parse_constant=_reject_constant, object_pairs_hook=_no_dupes)
    except (ValueError, UnicodeDecodeError):
        return None
    if not isinstance(obj, dict) or "cpu" not in obj or "ram" not in obj:
        return None
    cpu, ram = _measure(obj["cpu"]), _measure(obj["ram"])
    if cpu is None or ram is None:
        return None
    return cpu, ram
