"""The categorised facts against a plain-Python run of the same rules over the landed tables."""

from __future__ import annotations

import decimal
import hashlib
import os
import re

import pytest

from sudsflow.plans import gold

from .conftest import rows_of, sorted_tuples
from .test_brute_force import DATE, MONEY, by_file, dmy, fold, lenient, lines_by_file, norm_name, sheet_records, table

REVIEW = "Transação não Identificada - Avaliar"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def plain(v):
    return v is not None and re.fullmatch(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*", v) is not None


def comma(v):
    if v is None or v == "":
        return None
    t = v.replace(",", ".")
    return float(t) if plain(t) else "bad"


def loose_date(v):
    import datetime as dt

    m = re.fullmatch(r"\s*(\d{1,2})/(\d{1,2})/(\d{4})\s*", v or "")
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


def strip_spaces(v):
    return v.strip(" ") if v is not None else None


def search(text):
    return fold(text.lower())


def canonical(text):
    return re.sub(" +", " ", re.sub("[^a-z0-9 ]", "", text)).strip(" ")


def shortest(x):
    if x is None:
        return None
    d = decimal.Decimal(repr(x))
    s = format(d, "f")
    if "." in s:
        s = s.rstrip("0").rstrip(".")
    return "0" if s == "-0" else s


def md5(parts):
    return hashlib.md5("|".join(p for p in parts if p is not None).encode("utf-8")).hexdigest()


def bank1_rows(folder):
    alias = {"historico": "histrico", "debito": "dbito", "credito": "crdito", "descricao": "descrio"}
    cols = ("data", "documento", "historico", "debito", "credito", "saldo", "descricao")
    records = set()
    for rec in sheet_records(folder):
        records.add(tuple(rec.get(c) if rec.get(c) is not None else rec.get(alias.get(c, ""), None) for c in cols))
    out = set()
    for data, doc, hist, deb, cred, saldo, desc in records:
        amounts = [comma(deb), comma(cred), comma(saldo)]
        if "bad" in amounts:
            continue
        day = loose_date(data)
        if day is None or (amounts[0] is None and amounts[1] is None):
            continue
        out.add((day, strip_spaces(doc), strip_spaces(hist), amounts[0], amounts[1], amounts[2], strip_spaces(desc)))
    return out


def bank3_rows(folder):
    import csv

    out = set()
    for name, lines in lines_by_file(folder).items():
        if "bank3" not in name.lower() or not name.lower().endswith(".csv"):
            continue
        parsed = list(csv.reader(lines))
        start = next((i for i, cells in enumerate(parsed) if any("Data Lançamento" in c for c in cells)), None)
        if start is None:
            continue
        names = [norm_name(re.sub(r"\([^)]*\)", "", c)) for c in parsed[start]]
        for cells in parsed[start + 1 :]:
            vals = [c.strip().strip('"').strip() for c in cells]
            vals = [v if v != "" else None for v in vals]
            if all(v is None for v in vals[: len(names)]):
                continue
            rec = {n: (vals[i] if i < len(vals) else None) for i, n in enumerate(names)}
            day = dmy(rec.get("data_lancamento"))
            e, s = lenient(rec.get("entrada")), lenient(rec.get("saida"))
            if day is None or (e is None and s is None):
                continue
            out.add((day, strip_spaces(rec.get("titulo")), strip_spaces(rec.get("descricao")), e, s, lenient(rec.get("saldo_do_dia"))))
    return out


def rules_of(folder):
    valid = []
    for r in table(folder, "category_rules"):
        try:
            re.compile(r["pattern"])
        except re.error:
            continue
        valid.append((r["priority"], r["pattern"], r["label"]))
    return sorted(set(valid), key=lambda r: (r[0] is None, r[0] or 0, r[1].encode(), r[2].encode()))


def first_rule(text, rules):
    return next((label for _, pattern, label in rules if re.search(pattern, text)), None)


def ledger_entries(folder):
    entries = []
    for day, doc, hist, deb, cred, saldo, desc in bank1_rows(folder):
        text = search(" ".join([(doc or "").strip(" "), (hist or "").strip(" "), (desc or "").strip(" ")]))
        amount = deb if deb is not None else cred
        entries.append(("bank1", day, amount, deb is not None, text, search(hist.strip(" ")) if hist is not None else None, None, saldo))
    for day, titulo, desc, e, s, saldo in bank3_rows(folder):
        amount = None if s is None else (e if s == 0 else s)
        flag = None if s is None else s != 0
        text = search((titulo or "").strip(" ") + " " + (desc or "").strip(" ") + " ")
        entries.append(("bank3", day, amount, flag, text, None, search(desc.strip(" ")) if desc is not None else None, saldo))
    out = []
    for bank, day, amount, flag, text, hist, origin, saldo in entries:
        fp = md5([day.isoformat(), shortest(amount), "True" if flag else "False", canonical(text), shortest(saldo)])
        out.append((bank, day, amount, flag, text, hist, origin, saldo, fp))
    return out


def categorise_ledger(folder):
    rules = rules_of(folder)
    overrides = {r["fingerprint"]: r["label"] for r in table(folder, "category_overrides")}
    out = []
    for bank, day, amount, flag, text, hist, origin, saldo, fp in ledger_entries(folder):
        override = overrides.get(fp)
        candidate = override if override is not None else first_rule(text, rules)
        if "deb cartao" in text and amount == 0.01:
            cat = "Ciclo Interno Lavanderia"
        elif override is None and flag and hist == "doc/tedinternet" and amount == 8:
            cat = "Tarifa DOC/TED"
        elif override is None and origin == "net servicos":
            cat = "Conta de Internet"
        elif candidate == "Estorno ciclos PIX" and amount is not None and amount >= 80:
            cat = REVIEW
        elif candidate is None:
            cat = REVIEW
        else:
            cat = candidate
        out.append((bank, day, amount, flag, fp, cat))
    return out


def taxonomy_keys(folder):
    keys = {}
    for r in table(folder, "category_taxonomy"):
        keys.setdefault(r["descricao"], []).append(r["cd_descricao"])
    return keys


def test_gold_ledger(spark, folder):
    keys = taxonomy_keys(folder)
    entries = categorise_ledger(folder)
    banks = {b: i + 1 for i, b in enumerate(sorted({e[0] for e in entries}))}
    want = []
    for bank, day, amount, flag, fp, cat in entries:
        for k in keys.get(cat, [None]):
            want.append((fp, banks[bank], day, flag, k, None if amount is None else float(round(decimal.Decimal(repr(amount)), 2))))
    got = [(a, b, c, d, e, None if f is None else float(f)) for a, b, c, d, e, f in gold.gold_ledger(spark, folder).collect()]
    assert sorted_tuples(got) == sorted_tuples(want)


def card_lines(folder):
    out = set()
    for name, pages in by_file(table(folder, "card_pages"), "page_no").items():
        lines = [ln.strip() for p in sorted(pages) for ln in pages[p]["text"].split("\n")]
        due = None
        for ln in lines:
            if "venc" in ln.lower():
                m = re.search(DATE, ln)
                due = m.group(0) if m else None
                break
        holder, capture = None, False
        for ln in lines:
            low = ln.lower()
            if "coopcred" in low and "platinum" in low:
                m = re.search(r"-\s*(\d+)", ln)
                holder, capture = (ln.split("|")[0].strip(), m.group(1) if m else None), False
            elif "data" in low and "descri" in low:
                capture = True
            elif any(w in ln for w in ("Total", "*Valor", "Saldo")):
                capture = False
            elif capture and holder and re.search(DATE, ln):
                date = re.search(DATE, ln).group(0)
                amounts = re.findall(MONEY, ln)
                desc = ln.replace(date, "")
                for a in amounts:
                    desc = desc.replace(a, "")
                out.add((name, holder[0], holder[1], date, desc.strip(), tuple(amounts), ln, due))
    return out


def test_gold_card_purchases(spark, folder):
    rules = rules_of(folder)
    overrides = {r["fingerprint"]: r["label"] for r in table(folder, "category_overrides")}
    keys = taxonomy_keys(folder)
    want = []
    for _, holder, card, date, desc, amounts, _, due in card_lines(folder):
        if desc is None or "Pag de Fatura Via Deb Aut" in desc:
            continue
        m = re.search(r" - (\d+)/(\d+)$", desc)
        bare = re.sub(r" - (\d+)/(\d+)$", "", desc)
        text = search(" ".join([(holder or "").strip(" "), (card or "").strip(" "), bare.strip(" ")]))
        day = dmy(date)
        fp = md5([day.isoformat() if day else None, canonical(text)])
        amount = float(amounts[0].replace(".", "").replace(",", ".")) if amounts else None
        override = overrides.get(fp)
        candidate = override if override is not None else first_rule(text, rules)
        if candidate in ("Pagamento de Cliente via PIX", "Estorno para Cliente via PIX") and amount is not None and amount >= 80:
            cat = REVIEW
        elif candidate is None:
            cat = REVIEW
        else:
            cat = candidate
        nr_card = int(card) if card is not None and card.isdigit() and len(card) < 10 else None
        for k in keys.get(cat, [None]):
            want.append(
                (fp, 1, holder, nr_card, day, dmy(due), m is not None, int(m.group(1)) if m else 1, int(m.group(2)) if m else 1,
                 None if amount is None else amount > 0, k, amount)
            )
    got = rows_of(gold.gold_card_purchases(spark, folder))
    assert got == sorted_tuples(want)
