"""Fingerprints, CSV records and request bodies of real report rows, rebuilt in Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import re

import pytest

from fitrelay import jobs
from fitrelay.schemas import PAYLOAD_FIELDS, REPORT_COLUMN_NAMES



def _escape(s: str) -> str:
    out = []
    for ch in s:
        if ch == '"':
            out.append('\\"')
        elif ch == "\\":
            out.append("\\\\")
        elif ch == "\n":
            out.append("\\n")
        elif ch == "\r":
            out.append("\\r")
        elif ch == "\t":
            out.append("\\t")
        elif ord(ch) < 0x20:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return '"' + "".join(out) + '"'


def _text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%dT%H:%M:%S.") + f"{v.microsecond // 1000:03d}"
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _json_value(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    return _escape(_text(v))


def _json_object(pairs) -> str:
    return "{" + ",".join(f"{_escape(k)}:{_json_value(v)}" for k, v in pairs) + "}"


@pytest.fixture(scope="module")
def hashed(spark, sf_mid):
    return sorted(jobs.hashed_report_job(spark, sf_mid).collect(), key=lambda r: r.position)


def test_fingerprints_of_real_rows(hashed):
    for r in hashed:
        doc = _json_object([(c, r[c]) for c in REPORT_COLUMN_NAMES])
        assert r._hash == hashlib.sha1(doc.encode("utf-8")).hexdigest(), r.patient_id


def test_csv_records_of_real_rows(spark, sf_mid, hashed):
    def field(v):
        v = _text(v)
        if v is None:
            return ""
        v = str(v)
        return '"' + v.replace('"', '""') + '"' if re.search(r'[,"\r\n]', v) else v
    records = {r.record_no: r.record for r in jobs.csv_export_job(spark, sf_mid).collect()}
    assert records[0] == ",".join(REPORT_COLUMN_NAMES)
    for r in hashed:
        assert records[r.position] == ",".join(field(r[c]) for c in REPORT_COLUMN_NAMES)
    assert len(records) == len(hashed) + 1


def _blank(v) -> bool:
    return v is None or re.fullmatch(
        "[ \t\n\x0b\x0c\r\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]*", v
    ) is not None


def _date_only(v):
    if v is None:
        return None
    if isinstance(v, dt.date):
        return v.isoformat()
    for fmt, n in (("%Y-%m-%d", 10), ("%Y-%m-%d %H:%M:%S", 19)):
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}" + (r" \d{2}:\d{2}:\d{2}(\.\d+)?" if n == 19 else ""), v):
            try:
                return dt.datetime.strptime(v[:n], fmt).date().isoformat()
            except ValueError:
                return None
    return None


def _item(r):
    out = []
    for name, src in PAYLOAD_FIELDS:
        v = None if src is None else r[src]
        if src == "prescriptions":
            v = "-" if _blank(v) else v
        elif src == "last_visit_date":
            v = None if v is None else _text(v - dt.timedelta(hours=2)) + "Z"
        elif src in ("expiration_date", "transmission_to_worker", "transmission_to_employer",
                     "judgement_date"):
            v = _date_only(v)
        out.append((name, v))
    return out


def test_request_body_of_real_rows(spark, sf_mid, hashed):
    row = jobs.request_envelope_job(spark, sf_mid, execution_id="exec-1").first()
    items = ",".join(_json_object(_item(r)) for r in hashed[:20])
    assert row.body == '{"executionId":"exec-1","employeeDataList":[' + items + "]}"
    assert row.employee_count == min(20, len(hashed))
