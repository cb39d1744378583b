"""Folder scans over small files written by the test (contents made up for the test)."""

from __future__ import annotations

import os
import tempfile

import pandas as pd

from sudsflow.operators.grid import clean_grids
from sudsflow.sources.files import decode_binary_files, read_grid_files, read_text_files, scan_landed


def write(folder, name, text, binary=False):
    path = os.path.join(folder, name)
    if binary:
        with open(path, "wb") as fh:
            fh.write(text)
    else:
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)


def test_text_and_grid_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write(folder, "recebimentos_1.csv", "﻿Documento;Stone ID;Nº da Parcela\r\n1;100;1\r\n\r\n2;101;1\r\n")
    write(folder, "bank3_x.csv", 'Extrato\n\nData Lançamento,Data Contábil,Título,Descrição,Entrada(R$),Saída(R$),Saldo do Dia(R$)\n02/01/2024,,Pix,"A, B","1,00",0,\n')
    write(folder, "grid.csv", "Relatório;;;\nData;Doc;Valor;Saldo;Obs\n01/01/2024;1;2,00;3,00;\n02/01/2024;2;4,00;5,00;\n")
    lines = read_text_files(spark, folder)
    got = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    assert got[("recebimentos_1.csv", 2)] == "1;100;1\r" and ("recebimentos_1.csv", 5) not in got
    parsed = scan_landed(lines)
    assert sorted(r.stone_id for r in parsed["bank2"].collect()) == ["100", "101"]
    assert [r.descricao for r in parsed["bank3"].collect()] == ["A, B"]
    grids = read_grid_files(spark, folder, "grid.csv")
    records = sorted(clean_grids(grids).collect(), key=lambda r: r.row_no)
    assert [r.record for r in records] == [
        {"data": "01/01/2024", "doc": "1", "valor": "2,00", "saldo": "3,00"},
        {"data": "02/01/2024", "doc": "2", "valor": "4,00", "saldo": "5,00"},
    ]


def test_binary_decoder_hook(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write(folder, "a.bin", b"alpha\nbeta", binary=True)
    write(folder, "b.bin", b"gamma", binary=True)

    def decoder(name: str, content: bytes) -> pd.DataFrame:
        pages = content.decode("utf-8").split("\n")
        return pd.DataFrame({"file_name": name, "page_no": range(1, len(pages) + 1), "text": pages})

    df = decode_binary_files(spark, folder, decoder, "file_name string, page_no long, text string", "*.bin")
    assert sorted((r.file_name, r.page_no, r.text) for r in df.collect()) == [
        ("a.bin", 1, "alpha"),
        ("a.bin", 2, "beta"),
        ("b.bin", 1, "gamma"),
    ]
