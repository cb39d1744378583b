"""Sales and cycle facts against plain-Python joins over the landed tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest

from sudsflow.plans import gold

from .conftest import sorted_tuples
from .test_brute_force import table
from .test_brute_force_more import silver_receivables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def num(v, kind):
    try:
        return kind(v) if v is not None else None
    except (TypeError, ValueError):
        return None


def sales(folder):
    out = []
    for payload in {r["payload"] for r in table(folder, "pos_sales")}:
        p = json.loads(payload)
        t = dt.datetime.fromisoformat(p["data"].replace("Z", "")) - dt.timedelta(hours=3) if p.get("data") else None
        out.append((p, t))
    return out


def trimlow(v):
    return v.strip(" ").lower() if v is not None else None


def payment_methods(all_sales):
    first = {}
    for p, t in all_sales:
        k = (p.get("tipoPagamento"), p.get("bandeiraCartao"), p.get("tipoCartao"))
        d = t.date() if t else None
        if k not in first or (d is not None and (first[k] is None or d < first[k])):
            first[k] = d if k not in first or first[k] is None or d is not None else first[k]
    def key(item):
        (a, b, c), d = item
        return (d is None, d or dt.date.min, a is None, (a or "").encode(), b is None, (b or "").encode(), c is None, (c or "").encode())
    return [(i + 1, k) for i, (k, _) in enumerate(sorted(first.items(), key=key))]


def method_keys(p, methods):
    t = trimlow(p.get("tipoPagamento"))
    return [n for n, (a, b, c) in methods if t is not None and trimlow(a) == t and b == p.get("bandeiraCartao") and c == p.get("tipoCartao")] or [None]


def test_gold_sales(spark, folder):
    all_sales = sales(folder)
    methods = payment_methods(all_sales)
    coupons = sorted({p.get("cupom") for p, _ in all_sales if p.get("cupom") is not None}, key=lambda s: s.encode())
    coupon_dim = [(i + 1, c) for i, c in enumerate(coupons)]
    recv = {str(r[8]): r for r in silver_receivables(folder)}
    want = []
    for p, t in all_sales:
        cup = trimlow(p.get("cupom"))
        ckeys = [n for n, c in coupon_dim if cup is not None and trimlow(c) == cup] or [None]
        req = p.get("requisicao")
        key = re.sub(r"\.\d+$", "", req.strip(" ")) if req is not None else None
        r = recv.get(key) if key else None
        for m in method_keys(p, methods):
            for c in ckeys:
                want.append((
                    t, r[4] if r else None, r[16] if r else None, num(p.get("idVenda"), int), num(p.get("idLavanderia"), int),
                    p.get("status") == "SUCESSO" if p.get("status") is not None else None, num(p.get("cpfCliente"), int), m,
                    num(p.get("codErro"), int) if p.get("codErro") != "" else None, c, p.get("voucher") if p.get("voucher") != "" else None,
                    num(p.get("valor"), float), r[13] if r else None, num(p.get("valorSemDesconto"), float), r[12] if r else None,
                ))
    got = [tuple(r)[:-1] for r in gold.gold_sales(spark, folder).collect()]
    assert sorted_tuples(got) == sorted_tuples(want)


def test_gold_cycles(spark, folder):
    all_sales = sales(folder)
    methods = payment_methods(all_sales)
    machines = set()
    for r in table(folder, "pos_catalog"):
        if r["entity"] == "maquinas":
            m = json.loads(r["payload"])
            machines.add((num(m.get("id"), int), num(m.get("idLavanderia"), int), m.get("nome"), m.get("tipo")))
    rows = sorted(table(folder, "pos_sales"), key=lambda r: (r["extracted_at"], r["fetch_id"], r["page_no"], r["item_no"]))
    firsts, seen = {}, set()
    for r in rows:
        if r["payload"] in seen:
            continue
        seen.add(r["payload"])
        raw = json.loads(r["payload"], parse_float=str, parse_int=str)
        key = tuple(None if raw.get(k) is None else str(raw.get(k)) for k in ("idVenda", "data", "requisicao", "idLavanderia", "valor"))
        firsts.setdefault(key, r["payload"])
    want = []
    for payload in firsts.values():
        p = json.loads(payload)
        items = ((p.get("pedido") or {}).get("itens")) or []
        t = dt.datetime.fromisoformat(p["data"].replace("Z", "")) - dt.timedelta(hours=3) if p.get("data") else None
        store = num(p.get("idLavanderia"), int)
        for it in items:
            mk = [mid for mid, st, name, kind in machines
                  if st == store and trimlow(name) == trimlow(it.get("maquina")) and trimlow(kind) == trimlow(it.get("tipoServico"))
                  and trimlow(name) is not None and trimlow(kind) is not None] or [None]
            for m in mk:
                for pm in method_keys(p, methods):
                    want.append((t, num(p.get("idVenda"), int), store, m, p.get("status") == "SUCESSO" if p.get("status") is not None else None,
                                 num(p.get("codErro"), int) if p.get("codErro") != "" else None, pm, num(p.get("cpfCliente"), int)))
    got = [tuple(r) for r in gold.gold_cycles(spark, folder).collect()]
    assert sorted_tuples(got) == sorted_tuples(want)
