"""Parsers of landed inputs on small hand-written files (all content made up for the tests)."""

from __future__ import annotations

from sudsflow.operators.grid import clean_grids
from sudsflow.sources import landing, statements


def test_messy_sheet(spark):
    grid = [
        ["Extrato", None, None, None, None, None],
        ["Conta 1", None, None, None, None, None],
        ["Período", None, None, None, None, None],
        ["Data", "Histórico", "Débito", "Débito", "Saldo", "Obs"],
        ["02/05/2024", "Tarifa", "8,00", "1,00", "992,00", None],
        ["03/05/2024", "Pix", "2,00", None, "990,00", "  "],
        [None, None, None, None, None, None],
        ["Total", None, "10,00", None, None, None],
    ]
    rows = [("a.xls", i, cells) for i, cells in enumerate(grid)]
    # a repeated row copy and a second file without any header-like rows
    rows.append(("a.xls", 4, grid[4]))
    rows += [("b.xls", 0, ["x", None]), ("b.xls", 1, ["y", "z"])]
    df = spark.createDataFrame(rows, "file_name string, row_no long, cells array<string>")
    out = {(r.file_name, r.row_no): r.record for r in clean_grids(df).collect()}
    assert sorted(out) == [("a.xls", 4), ("a.xls", 5), ("b.xls", 1)]
    assert out[("a.xls", 4)] == {"data": "02/05/2024", "historico": "Tarifa", "debito": "8,00", "debito_2": "1,00", "saldo": "992,00"}
    assert out[("a.xls", 5)]["debito_2"] is None
    assert out[("b.xls", 1)] == {"x": "y"}


STATEMENT = """Vencimento 10/06/2024
MARIA TESTE | BANCO CARD - 1234
01/05/2024 Antes da tabela 9,99
Data Descrição Valor
05/05/2024 Loja Elétrica - 2/3 1.200,00
06/05/2024 Estorno -10,00
Total 1.190,00
07/05/2024 Depois do total 5,00
JOSE TESTE | BANCO CARD"""


def test_statement_blocks_across_pages(spark):
    page2 = "Data Descrição Valor\n08/05/2024 Mercado 20,00 4,00"
    pages = spark.createDataFrame(
        [("f.pdf", 1, STATEMENT), ("f.pdf", 2, page2), ("g.pdf", 1, "Data Descrição\n09/05/2024 Sem portador 1,00")],
        "file_name string, page_no int, text string",
    )
    recs = statements.extract_purchases(pages, holder_markers=("BANCO", "CARD")).collect()
    got = sorted((r.portador, r.cartao, r.descricao, tuple(r.valores_extraidos), r.dt_vencimento_fatura) for r in recs)
    assert got == [
        ("JOSE TESTE", None, "Mercado", ("20,00", "4,00"), "10/06/2024"),
        ("MARIA TESTE", "1234", "Estorno", ("-10,00",), "10/06/2024"),
        ("MARIA TESTE", "1234", "Loja Elétrica - 2/3", ("1.200,00",), "10/06/2024"),
    ]
    warn = statements.files_without_purchases(pages, statements.extract_purchases(pages, holder_markers=("BANCO", "CARD")))
    assert [r.file_name for r in warn.collect()] == ["g.pdf"]


def lines_frame(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_bank3_statement(spark):
    good = [
        "Extrato Conta Corrente",
        "Agência: 0001",
        "",
        "Data Lançamento,Data Contábil,Título,Descrição,Entrada(R$),Saída(R$),Saldo do Dia(R$)",
        '02/01/2024,02/01/2024,Pix recebido, João ,"1.234,56",0,"10,00"\r',
        "03/01/2024,03/01/25,Tarifa, Banco ,0,12.5",
        ",,,,,,",
        '04/01/2024,,Pix enviado,"Loja ""X""",,"99,90",,extra',
        "Total do período,,,,,,",
    ]
    df = lines_frame(spark, {"bank3_a.csv": good, "BANK3_b.csv": ["sem cabeçalho,1,2"], "outro.csv": ["x"]})
    entries, rejected = landing.bank3_parse(df)
    got = sorted((str(r.data_lancamento), str(r.data_contabil), r.titulo, r.descricao, r.entrada, r.saida, r.saldo_do_dia) for r in entries.collect())
    assert got == [
        ("2024-01-02", "2024-01-02", "Pix recebido", "João", 1234.56, 0.0, 10.0),
        ("2024-01-03", "None", "Tarifa", "Banco", 0.0, 12.5, None),
        # quote characters left at the edges after CSV unquoting are stripped too
        ("2024-01-04", "None", "Pix enviado", 'Loja "X', None, 99.9, None),
    ]
    assert [r.file_name for r in rejected.collect()] == ["BANK3_b.csv"]


def test_receivable_exports(spark):
    header = "﻿Documento;Stone ID;Nº da Parcela;Valor Bruto;Último Status"
    a = [header, "1;100;1;30,00;Previsto", "", "1;101;1;10,00;Pago\r"]
    b = [header.lstrip("﻿"), "1;100;1;30,00;Previsto", "1;100;1;30,00;Pago"]
    html = ["  <!DOCTYPE html>", "<html></html>"]
    df = lines_frame(spark, {"recebimentos_a.csv": a, "Recebimentos_b.CSV": b, "recebimentos_c.csv": html, "recebimentos_d.csv.crdownload": a})
    recs = landing.distinct_receivables(landing.receivable_records(df)).collect()
    got = sorted((r.stone_id, r.ultimo_status, r.valor_bruto, r.last_file, r.last_line) for r in recs)
    assert got == [
        ("100", "Pago", "30,00", "Recebimentos_b.CSV", 3),
        ("100", "Previsto", "30,00", "recebimentos_a.csv", 2),
        ("101", "Pago", "10,00", "recebimentos_a.csv", 4),
    ]
    status = {r.file_name: r.status for r in landing.receivable_file_status(df).collect()}
    assert status == {
        "recebimentos_a.csv": "loaded",
        "Recebimentos_b.CSV": "loaded",
        "recebimentos_c.csv": "html",
        "recebimentos_d.csv.crdownload": "partial",
    }


def test_delimiters(spark):
    df = lines_frame(
        spark,
        {
            "semi.csv": ["a;b;c", "1;2;3", "", "4;5;6"],
            "comma.csv": ['a,b,"c;d"', "1,2,3", "4,5,6"],
            "pipe.txt": ["a|b", "c|d"],
            "none.txt": ["abc", "def"],
            "tie.csv": ["a;b,c", "d;e,f"],
        },
    )
    got = {r.file_name: r.delimiter for r in landing.detect_delimiters(df).collect()}
    assert got == {"semi.csv": ";", "comma.csv": ",", "pipe.txt": "|", "none.txt": ";", "tie.csv": ";"}


def test_admission_and_routing(spark):
    rows = [
        ("x.csv.crdownload", "text/csv", 10, "a;b"),
        ("empty.csv", "text/csv", 0, ""),
        ("page.csv", "text/plain", 10, "  <html>"),
        ("sheet.xls", "application/vnd.ms-excel", 10, "ÐÏ"),
        ("RECEBIMENTOS.CSV", None, 10, "a;b"),
        ("bank3_x.csv", "application/octet-stream", 10, "Extrato"),
    ]
    df = spark.createDataFrame(rows, "file_name string, content_type string, size_bytes long, head string")
    got = {r.file_name: r.status for r in landing.admission_status(df).collect()}
    assert got == {
        "x.csv.crdownload": "partial",
        "empty.csv": "empty",
        "page.csv": "html",
        "sheet.xls": "not_csv",
        "RECEBIMENTOS.CSV": "accepted",
        "bank3_x.csv": "accepted",
    }
    routes = {r[0]: r[1] for r in df.select("file_name", landing.route_source("file_name")).collect()}
    assert routes["bank3_x.csv"] == "bank3" and routes["RECEBIMENTOS.CSV"] == "bank2" and routes["sheet.xls"] is None


def test_grid_fields_by_header_position(spark):
    from sudsflow.operators.grid import grid_fields

    rows = [
        ("a.xls", 0, ["Extrato", None, None, None, None]),
        ("a.xls", 1, ["Data", "Histrico", "Débito", "Saldo", "Vazia"]),
        ("a.xls", 2, ["01/05/2024", "PIX", "1,00", "9,00", None]),
        ("a.xls", 3, ["02/05/2024", None, "2,00", "7,00"]),
        ("b.xls", 0, ["Data", "Histórico", "Histrico", "Débito", "Saldo"]),
        ("b.xls", 1, ["03/05/2024", None, "TED", "3,00", "4,00"]),
        ("b.xls", 2, ["04/05/2024", "DOC", "x", "5,00", "1,00"]),
    ]
    df = spark.createDataFrame(rows, "file_name string, row_no long, cells array<string>")
    fields = {"data": ("data",), "historico": ("historico", "histrico"), "vazia": ("vazia",), "credito": ("credito",)}
    got = sorted(tuple(r) for r in grid_fields(df, fields).collect())
    assert got == [
        ("a.xls", 2, "01/05/2024", "PIX", None, None),
        ("a.xls", 3, "02/05/2024", None, None, None),
        ("b.xls", 1, "03/05/2024", "TED", None, None),
        ("b.xls", 2, "04/05/2024", "DOC", None, None),
    ]
