"""Load mode, high-water marks and extraction windows against a plain-Python plan."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from sudsflow.plans import modes

from .conftest import rows_of, sorted_tuples
from .test_brute_force import dmy, table
from .test_brute_force_gold import bank3_rows, card_lines, sheet_records
from .test_brute_force_more import receivable_records


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def marks(folder):
    def latest(values):
        vals = [v for v in values if v is not None]
        return dt.datetime.combine(max(vals), dt.time()) if vals else None

    alias = {"data": "data"}
    bank1 = latest(dmy(r.get("data")) for r in sheet_records(folder) if r.get(alias["data"]) is not None)
    bank2 = latest(dmy(r["data_de_vencimento"]) for r in receivable_records(folder))
    bank3 = latest(r[0] for r in bank3_rows(folder))
    cards = latest(dmy(r[3]) for r in card_lines(folder))
    sales = [json.loads(r["payload"]).get("data") for r in table(folder, "pos_sales")]
    api = max((dt.datetime.fromisoformat(s.replace("Z", "")) for s in sales if s), default=None)
    return {"bank1": bank1, "bank2": bank2, "bank3": bank3, "bank1_cartao": cards, "laundry_system": api}


def date_windows(source, start, end, days=150):
    out, s, n = [], start, 1
    while s <= end:
        e = min(s + dt.timedelta(days=days - 1), end)
        out.append((source, n, dt.datetime.combine(s, dt.time()), dt.datetime.combine(e, dt.time())))
        s, n = e + dt.timedelta(days=1), n + 1
    return out


def api_windows(start, end):
    out, s, n = [], start, 1
    while s <= end:
        reach = min(s + dt.timedelta(days=89), end)
        out.append(("laundry_system", n, s, dt.datetime.combine(reach.date(), dt.time(23, 59, 59, 999999))))
        s, n = s + dt.timedelta(days=89, seconds=1), n + 1
    return out


def test_marks_and_windows(spark, folder):
    h = marks(folder)
    assert {r.source: r.high_water for r in modes.extraction_high_water_marks(spark, folder).collect()} == h
    run = modes.DEFAULT_RUN_TIME
    mode = {r.mode for r in modes.choose_load_mode(spark, folder).collect()}
    assert len(mode) == 1
    if mode == {"incremental"}:
        b1 = h["bank1"].date() if h["bank1"] else dt.date(2023, 12, 14)
        b2 = (h["bank2"].date() - dt.timedelta(days=60)) if h["bank2"] else dt.date(2024, 3, 27)
        api = (h["laundry_system"] - dt.timedelta(seconds=5)) if h["laundry_system"] else dt.datetime(2024, 4, 1)
        want = (date_windows("bank1", b1, run.date() + dt.timedelta(days=2)) + date_windows("bank2", b2, run.date() + dt.timedelta(days=90))
                + api_windows(api, run))
    else:
        want = (date_windows("bank1", dt.date(2023, 12, 14), dt.date(2025, 12, 31)) + date_windows("bank2", dt.date(2024, 3, 27), dt.date(2025, 12, 31))
                + api_windows(dt.datetime(2024, 4, 1), dt.datetime(2025, 12, 31, 23, 59, 59)))
    assert rows_of(modes.plan_extraction_windows(spark, folder)) == sorted_tuples(want)
