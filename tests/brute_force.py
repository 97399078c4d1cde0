"""Plain-Python versions of the message rules, used as the expected side of tests."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq

_DECODER = json.JSONDecoder()


def first_json_value(text: str):
    """The first JSON value of ``text`` and whether it parsed; trailing content is ignored."""
    stripped = text.lstrip(" \t\r\n")
    try:
        value, _ = _DECODER.raw_decode(stripped)
        return value, True
    except ValueError:
        return None, False


def field_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def decode_payload(raw: bytes | None, fields: list[str]) -> list[tuple]:
    """Records of one payload under string ``fields`` by the permissive reader rules."""
    if raw is None:
        return []
    text = raw.decode("utf-8", errors="replace")
    if text.strip(" \t\r\n") == "":
        return []
    value, ok = first_json_value(text)
    nulls = [tuple(None for _ in fields)]
    if not ok:
        return nulls
    if isinstance(value, dict):
        return [tuple(field_text(value.get(f)) for f in fields)]
    if isinstance(value, list):
        if all(isinstance(v, dict) for v in value):
            return [tuple(field_text(v.get(f)) for f in fields) for v in value]
        return nulls
    return nulls


def is_malformed(raw: bytes | None) -> bool:
    if raw is None:
        return False
    text = raw.decode("utf-8", errors="replace")
    if text.strip(" \t\r\n") == "":
        return False
    value, ok = first_json_value(text)
    if not ok:
        return True
    if isinstance(value, dict):
        return False
    if isinstance(value, list):
        return not all(isinstance(v, dict) for v in value)
    return True


def utc(ts: dt.datetime) -> dt.datetime:
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


def messages(folder: str) -> list[dict]:
    return pq.read_table(f"{folder}/topic_messages.parquet").to_pylist()


def bronze_person_rows(folder: str) -> list[tuple]:
    """(ID, Nome, Sexo, timestamp, year, month, day, hour) for every person record."""
    out = []
    for m in messages(folder):
        if m["topic"] != "person":
            continue
        ts = utc(m["timestamp"])
        for rec in decode_payload(m["value"], ["ID", "Nome", "Sexo"]):
            out.append((*rec, ts, ts.year, ts.month, ts.day, ts.hour))
    return out
