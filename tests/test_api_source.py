"""The API data source over a file-backed transport (records made up for the test)."""

from __future__ import annotations

import json
import os
import tempfile

from sudsflow.sources.api import as_landed, fetch


def write_pages(root, endpoint, window, pages):
    folder = os.path.join(root, endpoint, str(window))
    os.makedirs(folder, exist_ok=True)
    for n, records in enumerate(pages):
        with open(os.path.join(folder, f"page-{n}.json"), "w", encoding="utf-8") as fh:
            json.dump(records, fh)


def test_windows_are_paged_until_empty(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_pages(root, "vendas", 1, [[{"idVenda": 1}, {"idVenda": 2}], [{"idVenda": 3}], []])
    write_pages(root, "vendas", 2, [[{"idVenda": 4, "nome": "José"}]])
    windows = [{"start": "2024-04-01T00:00:00", "end": "2024-06-29T23:59:59"}, {"start": "2024-06-29T00:00:01", "end": "2024-09-26T23:59:59"}]
    df = fetch(spark, "vendas", f"file:{root}", windows, page_size=2)
    got = sorted((r.window_no, r.page_no, r.item_no, json.loads(r.payload)["idVenda"]) for r in df.collect())
    assert got == [(1, 0, 0, 1), (1, 0, 1, 2), (1, 1, 0, 3), (2, 0, 0, 4)]
    assert "José" in [r.payload for r in df.collect() if "nome" in r.payload][0]
    assert fetch(spark, "vendas", f"file:{root}", []).count() == 0
    landed = as_landed(df, 7, "2024-10-01 09:00:00")
    assert landed.columns == ["fetch_id", "page_no", "item_no", "extracted_at", "payload"] and landed.count() == 4


def test_snapshot_endpoint(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_pages(root, "maquinas", 0, [[{"id": 1}], [{"id": 2}]])
    assert fetch(spark, "maquinas", f"file:{root}", snapshot=True).count() == 2
