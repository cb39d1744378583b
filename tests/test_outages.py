"""Outages of stores against a plain walk through each store's sales, with made-up late and revised records."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest

from sudsflow.session import new_work_dir
from sudsflow.streaming.outages import outage_batch, reported_outages
from sudsflow.streaming.sales import POS_SALES_SCHEMA
from sudsflow.streaming.state import StateStore

from .conftest import rows_of, sorted_tuples

START = dt.datetime(2025, 3, 1)


def expected_outages(records, min_failures=2):
    firsts = {}
    for fetch, page, item, at, payload in records:
        firsts[payload] = min(firsts.get(payload, (at, fetch, page, item)), (at, fetch, page, item))
    latest = {}
    for payload, place in firsts.items():
        sale = json.loads(payload)
        latest[sale["idVenda"]] = max(latest.get(sale["idVenda"], (place, sale)), (place, sale), key=lambda v: v[0])
    stores = defaultdict(list)
    for _, sale in latest.values():
        if sale["status"] in ("SUCESSO", "FALHA") and sale["data"] and sale["idLavanderia"]:
            when = dt.datetime.fromisoformat(sale["data"].rstrip("Z")) - dt.timedelta(hours=3)
            stores[sale["idLavanderia"]].append((when, sale["idVenda"], sale["status"], sale["codErro"]))
    found = []
    for store, sales in stores.items():
        run = []
        for sale in [*sorted(sales, key=lambda s: s[:2]), None]:
            if sale and sale[2] == "FALHA":
                run.append(sale)
                continue
            if len(run) >= min_failures:
                codes = Counter(s[3] for s in run if s[3])
                code = min(codes, key=lambda c: (-codes[c], c)) if codes else None
                found.append((store, run[0][1], run[0][0], len(run), sale and sale[0], code))
            run = []
    return found


def made_up_records(seed, n=400):
    rng = random.Random(seed)
    records, payloads = [], []
    for i in range(n):
        if payloads and rng.random() < 0.1:
            payload = rng.choice(payloads)
        else:
            day = START + dt.timedelta(hours=rng.randrange(24 * 6))
            sale = {
                "idVenda": rng.randrange(n // 2),
                "idLavanderia": rng.choice([1, 1, 1, 2, None]),
                "data": rng.choice([f"{day.isoformat()}Z"] * 20 + [None]),
                "status": rng.choice(["FALHA"] * 6 + ["SUCESSO"] * 3 + ["PENDENTE"]),
                "codErro": rng.choice(["10", "9", "", None]),
            }
            payload = json.dumps(sale)
        payloads.append(payload)
        records.append((i // 50, i % 50, 0, START + dt.timedelta(days=i // 50), payload))
    return records


@pytest.mark.parametrize("in_order", [True, False])
def test_outages_do_not_depend_on_batches(spark, in_order):
    records = made_up_records(seed=5)
    arriving = records if in_order else random.Random(1).sample(records, len(records))
    state = StateStore(spark, new_work_dir(spark, "test"))
    assert reported_outages(state).count() == 0
    for number, (first, last) in enumerate([(0, 150), (150, 380), (380, 400)]):
        batch = spark.createDataFrame(arriving[first:last], POS_SALES_SCHEMA)
        outage_batch(batch, number, state)
        outage_batch(batch, number, state)
        assert rows_of(reported_outages(state)) == sorted_tuples(expected_outages(arriving[:last]))
    assert len(expected_outages(records)) > 10
