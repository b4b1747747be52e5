"""Builders of small landing tables for tests. All content is made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

T0 = datetime(2026, 1, 5, 8, 0, 0)

PAGE_SCHEMA_C = (
    "page_id bigint, fetch_id bigint, endpoint string, page int, fetched_at timestamp_ntz, "
    "landed_at timestamp_ntz, body string"
)
PAGE_SCHEMA_I = (
    "page_id bigint, fetch_id bigint, metric_id string, date_range string, page int, "
    "fetched_at timestamp_ntz, landed_at timestamp_ntz, body string"
)


def country(code, name, region, tier, capital="Capital", lat="1.0", lon="2.0", iso3=None):
    rec = {"id": iso3 or f"X{code}", "iso2Code": code, "name": name,
           "region": None if region is None else {"id": "R", "iso2code": "R", "value": region},
           "incomeLevel": None if tier is None else {"id": "T", "iso2code": "T", "value": tier},
           "capitalCity": capital, "latitude": lat, "longitude": lon}
    return rec


def obs(metric, code, date, value, name=None, metric_name=None):
    return {"indicator": {"id": metric, "value": metric_name or f"{metric} name"},
            "country": {"id": code, "value": name or f"{code} land"},
            "countryiso3code": f"X{code}", "date": date, "value": value,
            "unit": "", "obs_status": "", "decimal": 0}


def body(records, pages=1, total=None, page=1):
    meta = {"page": page, "pages": pages, "per_page": "20000", "total": len(records) if total is None else total}
    return json.dumps([meta, records])


def at(minutes: float) -> datetime:
    return T0 + timedelta(minutes=minutes)
