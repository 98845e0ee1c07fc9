"""Warehouse builds: restart after a stop, idempotent reruns, errors raised and old tables kept."""

from __future__ import annotations

import datetime as dt

import pytest

from lumbung.plans import warehouse as W
from tests.compare import normalise

AS_OF = dt.date(2026, 1, 1)
RUN = dt.datetime(2026, 1, 1, 8, 30)


def _snapshot(store):
    wh = W.Warehouse(store)
    return {name: normalise([tuple(r) for r in wh[name].collect()]) for name in W.WAREHOUSE_TABLES}


def test_command_line_build_and_export(spark, sf_small, scratch, capsys):
    import os

    from lumbung.__main__ import main

    warehouse = os.path.join(scratch, "wh")
    assert main(["build", "--sources", sf_small, "--warehouse", warehouse, "--tag", "cli"]) == 0
    built = capsys.readouterr().out.splitlines()
    assert len(built) == 9 and built[0].startswith("dim_waktu\t")
    assert main(["export-kpis", "--warehouse", warehouse, "--out", os.path.join(scratch, "kpi")]) == 0
    exported = capsys.readouterr().out.splitlines()
    assert sum(1 for line in exported if "\tkpi\t" in line) == 4
