"""Receivables, sales joins, override audit, identity groups and links against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest

from sudsflow.plans import customers, gold, reports, silver

from .conftest import rows_of, sorted_tuples
from .test_brute_force import lines_by_file, norm_name, table
from .test_brute_force_gold import comma, ledger_entries, card_lines, search, md5, dmy


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


COLS = ("documento", "stonecode", "categoria", "data_da_venda", "data_de_vencimento", "data_de_vencimento_original",
        "bandeira", "produto", "stone_id", "qtd_de_parcelas", "no_da_parcela", "valor_bruto", "valor_liquido",
        "desconto_de_mdr", "desconto_de_antecipacao", "desconto_unificado", "ultimo_status", "data_do_ultimo_status")


def receivable_records(folder):
    best = {}
    for name, lines in lines_by_file(folder).items():
        low = name.lower()
        if not (low.startswith("recebimentos") and low.endswith(".csv")) or not lines:
            continue
        if lines[0].lstrip("﻿").strip().startswith("<"):
            continue
        names = [norm_name(c) for c in lines[0].split(";")]
        for no, line in enumerate(lines[1:], start=2):
            if line == "":
                continue
            cells = [c if c != "" else None for c in line.split(";")]
            rec = {n: (cells[i] if i < len(cells) else None) for i, n in enumerate(names)}
            key = tuple(rec.get(c) for c in COLS)
            best[key] = max(best.get(key, (name, no)), (name, no))
    return [dict(zip(COLS, k), last_file=v[0], last_line=v[1]) for k, v in best.items()]


def whole(v, kind=int):
    if v is None or v == "":
        return None
    return kind(v.strip()) if re.fullmatch(r"\s*[+-]?\d+\s*", v) else "bad"


def ts(v):
    m = re.fullmatch(r"(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})(?::(\d{2}))?", v or "")
    if not m:
        return None if not v else "bad"
    try:
        return dt.datetime(int(m[3]), int(m[2]), int(m[1]), int(m[4]), int(m[5]), int(m[6] or 0))
    except ValueError:
        return "bad"


def day(v):
    if not v:
        return None
    d = dmy(v)
    return d if d is not None else "bad"


def typed_receivable(r):
    import decimal

    out = {
        "stonecode": whole(r["stonecode"]),
        "stoneid": whole(r["stone_id"], decimal.Decimal),
        "qtdparcelas": whole(r["qtd_de_parcelas"]),
        "noparcela": whole(r["no_da_parcela"]),
        "datavenda": ts(r["data_da_venda"]),
        "datavencimento": day(r["data_de_vencimento"]),
        "datavencimentooriginal": day(r["data_de_vencimento_original"]),
        "dataultimostatus": ts(r["data_do_ultimo_status"]),
        "valorbruto": comma(r["valor_bruto"]),
        "valorliquido": comma(r["valor_liquido"]),
        "descontomdr": comma(r["desconto_de_mdr"]),
        "descontoantecipacao": comma(r["desconto_de_antecipacao"]),
        "descontounificado": comma(r["desconto_unificado"]),
    }
    return None if "bad" in out.values() else out


def silver_receivables(folder):
    latest = {}
    for r in receivable_records(folder):
        t = typed_receivable(r)
        if t is None:
            continue
        row = (r["documento"], t["stonecode"], r["categoria"], t["datavenda"], t["datavencimento"], t["datavencimentooriginal"],
               r["bandeira"], r["produto"], t["stoneid"], t["qtdparcelas"], t["noparcela"], t["valorbruto"], t["valorliquido"],
               t["descontomdr"], t["descontoantecipacao"], t["descontounificado"], r["ultimo_status"], t["dataultimostatus"])
        k = t["stoneid"]
        if k not in latest or (r["last_file"], r["last_line"]) > latest[k][0]:
            latest[k] = ((r["last_file"], r["last_line"]), row)
    return [v[1] for v in latest.values()]


def test_silver_receivables(spark, folder):
    got = rows_of(silver.silver_receivables(spark, folder).drop("datepartition"))
    assert got == sorted_tuples(silver_receivables(folder))


def test_quarantine(spark, folder):
    from .test_brute_force_gold import sheet_records

    counts = {}
    for r in receivable_records(folder):
        checks = {
            "stonecode": whole(r["stonecode"]), "stone_id": whole(r["stone_id"]), "qtd_de_parcelas": whole(r["qtd_de_parcelas"]),
            "no_da_parcela": whole(r["no_da_parcela"]), "data_da_venda": ts(r["data_da_venda"]),
            "data_de_vencimento": day(r["data_de_vencimento"]), "data_de_vencimento_original": day(r["data_de_vencimento_original"]),
            "data_do_ultimo_status": ts(r["data_do_ultimo_status"]),
        }
        for m in ("valor_bruto", "valor_liquido", "desconto_de_mdr", "desconto_de_antecipacao", "desconto_unificado"):
            checks[m] = comma(r[m])
        for c, v in checks.items():
            if v == "bad":
                counts[("bank2", c, r[c])] = counts.get(("bank2", c, r[c]), 0) + 1
    alias = {"historico": "histrico", "debito": "dbito", "credito": "crdito", "descricao": "descrio"}
    seen = set()
    for rec in sheet_records(folder):
        row = tuple(rec.get(c) if rec.get(c) is not None else rec.get(alias.get(c, ""), None)
                    for c in ("data", "documento", "historico", "debito", "credito", "saldo", "descricao"))
        if row in seen:
            continue
        seen.add(row)
        for c, v in zip(("debito", "credito", "saldo"), row[3:6]):
            if comma(v) == "bad":
                counts[("bank1", c, v)] = counts.get(("bank1", c, v), 0) + 1
    want = [(*k, v) for k, v in counts.items()]
    assert rows_of(silver.quarantine_bad_values(spark, folder)) == sorted_tuples(want)


def latest_sales(folder):
    rows = sorted(table(folder, "pos_sales"), key=lambda r: (r["extracted_at"], r["fetch_id"], r["page_no"], r["item_no"]))
    first = {}
    for r in rows:
        first.setdefault(r["payload"], r)
    latest = {}
    for r in first.values():
        p = json.loads(r["payload"])
        try:
            key = int(p.get("idVenda")) if p.get("idVenda") is not None else None
        except (TypeError, ValueError):
            key = None
        order = (r["extracted_at"], r["fetch_id"], r["page_no"], r["item_no"])
        if key not in latest or order > latest[key][0]:
            latest[key] = (order, p)
    return [v[1] for v in latest.values()]


def test_unmatched_settlements(spark, folder):
    recs = silver_receivables(folder)
    recv = {}
    for r in recs:
        k = None if r[8] is None else str(r[8])
        recv[k] = (r[11], r[3].date() if r[3] else None)
    sale_keys = set()
    want = []
    for p in latest_sales(folder):
        if p.get("status") != "SUCESSO" or (p.get("tipoPagamento") or "").strip(" ").upper() != "TEF" or p.get("tipoPagamento") is None:
            continue
        req = p.get("requisicao")
        key = re.sub(r"\.\d+$", "", req.strip(" ")) if req is not None else None
        t = dt.datetime.fromisoformat(p["data"].replace("Z", "")) - dt.timedelta(hours=3)
        if key is None or key == "" or key not in recv:
            want.append(("sale", str(p["idVenda"]), p.get("valor"), t.date()))
        if key:
            sale_keys.add(key)
    for k, (amount, d) in recv.items():
        if k not in sale_keys:
            want.append(("receivable", k, amount, d))
    assert rows_of(reports.unmatched_settlements_query(spark, folder)) == sorted_tuples(want)


def test_identity_groups(spark, folder):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = {}
    for r in table(folder, "pos_customers"):
        p = json.loads(r["payload"])
        if p.get("id") is None:
            continue
        i = int(p["id"])
        parent.setdefault(i, i)
        email = (p.get("email") or "").strip(" ").lower()
        for v in (
            f"cpf:{p['cpf']}" if p.get("cpf") not in (None, "00000000000") else None,
            f"email:{email}" if email else None,
            f"phone:{p['telefone']}" if p.get("telefone") else None,
        ):
            if v:
                by_value.setdefault(v, set()).add(i)
    for ids in by_value.values():
        ids = sorted(ids)
        for j in ids[1:]:
            a, b = find(j), find(ids[0])
            parent[max(a, b)] = min(a, b)
    groups = {}
    for i in parent:
        groups.setdefault(find(i), []).append(i)
    want = [(i, min(groups[find(i)]), len(groups[find(i)])) for i in parent]
    assert rows_of(customers.customer_identity_merge(spark, folder)) == sorted_tuples(want)


def test_fee_rates_and_calendar(spark, folder):
    latest = {}
    for r in receivable_records(folder):
        k = (r["stone_id"], r["no_da_parcela"])
        if k not in latest or (r["last_file"], r["last_line"]) > (latest[k]["last_file"], latest[k]["last_line"]):
            latest[k] = r

    def money(v):
        if v is None:
            return None
        t = v.replace(".", "").replace(",", ".")
        return float(t) if re.fullmatch(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*", t) else None

    fees, cal = {}, {}
    for r in latest.values():
        g, f = money(r["valor_bruto"]), money(r["desconto_de_mdr"])
        when = ts(r["data_da_venda"])
        month = when.date().replace(day=1) if isinstance(when, dt.datetime) else None
        if g is not None and f is not None:
            k = (r["bandeira"], r["produto"], month)
            n, sg, sf = fees.get(k, (0, 0.0, 0.0))
            fees[k] = (n + 1, sg + g, sf + f)
        due = dmy(r["data_de_vencimento"])
        k2 = (due, r["ultimo_status"])
        n, sg, sn, has_g, has_n = cal.get(k2, (0, 0.0, 0.0, False, False))
        net = money(r["valor_liquido"])
        cal[k2] = (n + 1, sg + (g or 0.0), sn + (net or 0.0), has_g or g is not None, has_n or net is not None)
    want_fees = [(*k, n, sg, -sf, (-sf / sg) if sg != 0 else None) for k, (n, sg, sf) in fees.items()]
    assert rows_of(reports.acquirer_fee_rates_query(spark, folder)) == sorted_tuples(want_fees)
    want_cal = [(*k, n, sg if hg else None, sn if hn else None) for k, (n, sg, sn, hg, hn) in cal.items()]
    assert rows_of(reports.settlement_cash_calendar_query(spark, folder)) == sorted_tuples(want_cal)
