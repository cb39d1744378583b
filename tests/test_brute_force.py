"""Parsers compared with plain-Python re-implementations of their rules over the landed tables."""

from __future__ import annotations

import csv
import datetime as dt
import json
import os
import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from sudsflow.plans import customers, raw

from .conftest import rows_of, sorted_tuples


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def fold(s):
    return "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))


def norm_name(s):
    s = fold(s).lower()
    s = re.sub(r"[\s\-]+", "_", s)
    s = re.sub(r"[^a-z0-9_]", "", s)
    s = re.sub(r"_+", "_", s)
    return s.strip("_")


def blank(c):
    return c is None or c.strip() == ""


def unique(names):
    out = []
    for n in names:
        if n in out:
            k = 2
            while f"{n}_{k}" in out:
                k += 1
            n = f"{n}_{k}"
        out.append(n)
    return out


def by_file(rows, key):
    files_ = {}
    for r in rows:
        files_.setdefault(r["file_name"], {})[r[key]] = r
    return files_


def sheet_records(folder):
    out = []
    for name, rows in by_file(table(folder, "account_sheets"), "row_no").items():
        order = sorted(rows)
        cells = [rows[i]["cells"] for i in order]
        filled = [sum(not blank(c) for c in cs) for cs in cells]
        header = 0
        for i in range(len(order) - 1):
            if filled[i] >= 4 and filled[i + 1] >= 4:
                header = i
                break
        data = []
        for cs in cells[header + 1 :]:
            if all(blank(c) for c in cs):
                break
            data.append(cs)
        head = cells[header]
        names = unique([f"unnamed_{i + 1}" if blank(c) or norm_name(c) == "" else norm_name(c) for i, c in enumerate(head)])
        kept = [i for i, c in enumerate(head) if not blank(c) and any(i < len(d) and not blank(d[i]) for d in data)]
        for d in data:
            out.append({names[i]: (d[i] if i < len(d) else None) for i in kept})
    return out


def test_account_sheets(spark, folder):
    alias = {"historico": "histrico", "debito": "dbito", "credito": "crdito", "descricao": "descrio"}
    cols = raw.BANK1_COLUMNS
    want = set()
    for rec in sheet_records(folder):
        want.add(tuple(rec.get(c, rec.get(alias.get(c, ""), None)) if rec.get(c) is not None else rec.get(alias.get(c, ""), None) for c in cols))
    got = rows_of(raw.ingest_account_sheets(spark, folder))
    assert got == sorted_tuples(want)


def clean(line):
    return re.sub("\r$", "", re.sub("^﻿", "", line))


def lines_by_file(folder):
    out = {}
    for name, rows in by_file(table(folder, "landing_lines"), "line_no").items():
        out[name] = [clean(rows[i]["line"]) for i in sorted(rows)]
    return out


def lenient(v):
    if v is None:
        return None
    if "." in v and "," in v:
        v = v.replace(".", "").replace(",", ".")
    elif "," in v:
        v = v.replace(",", ".")
    try:
        return float(v) if re.fullmatch(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*", v) else None
    except ValueError:
        return None


def dmy(v):
    if v is None or not re.fullmatch(r"\d{2}/\d{2}/\d{4}", v):
        return None
    try:
        return dt.datetime.strptime(v, "%d/%m/%Y").date()
    except ValueError:
        return None


def test_bank3_files(spark, folder):
    want = set()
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
            if all(v is None for v in vals):
                continue
            rec = {n: (vals[i] if i < len(vals) else None) for i, n in enumerate(names)}
            row = (
                dmy(rec.get("data_lancamento")),
                dmy(rec.get("data_contabil")),
                rec.get("titulo"),
                rec.get("descricao"),
                lenient(rec.get("entrada")),
                lenient(rec.get("saida")),
                lenient(rec.get("saldo_do_dia")),
            )
            if row[0] is not None and (row[4] is not None or row[5] is not None):
                want.add(row)
    assert rows_of(raw.ingest_bank3_files(spark, folder)) == sorted_tuples(want)


def test_receivable_files(spark, folder):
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
            key = tuple(rec.get(c) for c in raw.landing.RECEIVABLE_COLUMNS)
            best[key] = max(best.get(key, (name, no)), (name, no))
    want = [k + v for k, v in best.items()]
    assert rows_of(raw.ingest_receivable_files(spark, folder)) == sorted_tuples(want)


DATE = r"\d{2}/\d{2}/\d{4}"
MONEY = r"-?\d{1,3}(?:\.\d{3})*,\d{2}"


def test_card_statements(spark, folder):
    want = set()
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
                want.add((name, holder[0], holder[1], date, desc.strip(), tuple(amounts), ln, due))
    assert rows_of(raw.ingest_card_statements(spark, folder)) == sorted_tuples(want)


def test_change_history(spark, folder):
    snaps = {}
    for r in table(folder, "pos_customers"):
        p = json.loads(r["payload"])
        key = p.get("id")
        snaps.setdefault(key, []).append((r["extracted_at"], r["fetch_id"], tuple(p.get(f) for f in customers.TRACKED)))
    want = []
    for key, rows in snaps.items():
        if key is None:
            continue
        rows = sorted(set(rows))
        opened = []
        prev = None
        for at, _, fields in rows:
            if prev is None or fields != prev:
                if opened and opened[-1][0] == at:
                    opened[-1] = (at, fields)
                else:
                    opened.append((at, fields))
            prev = fields
        for i, (at, fields) in enumerate(opened):
            nxt = opened[i + 1][0] if i + 1 < len(opened) else None
            want.append((int(key), at, nxt, nxt is None, *fields))
    got = [r for r in rows_of(customers.customer_change_history(spark, folder)) if r[0] is not None]
    assert got == sorted_tuples(want)
