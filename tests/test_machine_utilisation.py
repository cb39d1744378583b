"""Machine utilisation on a few made-up cycles and machine versions."""

from __future__ import annotations

import datetime as dt

from sudsflow.plans import reports

from .conftest import rows_of


def test_idle_renamed_and_unknown_machines(spark):
    nine = dt.datetime(2025, 1, 2, 9, 30)
    cycles = [
        (1, "Lavadora 1 ", "LAVAGEM", "SUCESSO", nine),
        (1, "Nova", "Lavagem", "SUCESSO", nine),
        (1, "Sumiu", "Lavagem", "SUCESSO", nine),
        (1, None, "Lavagem", "SUCESSO", nine),
        (1, "Nova", "Lavagem", "FALHA", nine),
        (1, "Nova", "Lavagem", "SUCESSO", None),
        (2, "Nova", "Lavagem", "SUCESSO", nine),
        (None, "Nova", "Lavagem", "SUCESSO", nine),
    ]
    # machine 10 was renamed; 11 shares its new name, so the smaller id takes the cycle
    machines = [(10, 1, "lavadora 1", "lavagem"), (10, 1, "Nova", "Lavagem"), (11, 1, "Nova", "Lavagem"), (None, 1, "x", "y"), (12, None, "x", "y")]
    got = reports.store_machine_utilisation(
        spark.createDataFrame(cycles, "idlavanderia int, maquina string, tiposervico string, status string, data timestamp_ntz"),
        spark.createDataFrame(machines, "id bigint, idlavanderia bigint, nome string, tipo string"),
    )
    assert rows_of(got) == [(1, 10, 9, 2, 2, 4, 1.0), (1, 11, 9, 0, 2, 4, 0.0)]


def test_cycles_count_once(spark, small):
    rows = reports.store_machine_utilisation_query(spark, small).collect()
    assert rows and len({(r.idlavanderia, r.cd_maquina, r.hour) for r in rows}) == len(rows)
    owned, store = {}, {}
    for r in rows:
        owned[r.idlavanderia, r.hour] = owned.get((r.idlavanderia, r.hour), 0) + r.cycles
        store[r.idlavanderia, r.hour] = r.store_cycles
    assert all(owned[k] <= store[k] for k in store)
