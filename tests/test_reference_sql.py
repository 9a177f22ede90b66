"""Every job that has a ``<NAME>_SQL`` statement beside it must agree with it.

Jobs run on the sf0.01 tables and on the small table copy with NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib
import inspect

import pytest

from compare import assert_same, duckdb_over
from conftest import data_root

MODULES = [
    "stayledger.plans.stays",
    "stayledger.plans.billing",
    "stayledger.plans.rooms",
    "stayledger.plans.availability",
    "stayledger.plans.lifecycle",
    "stayledger.plans.reports",
    "stayledger.plans.analytics",
    "stayledger.plans.runs",
    "stayledger.plans.guests",
    "stayledger.streaming.jobs",
]


def _pairs():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod_name or name.startswith("_"):
                continue
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if sql is not None:
                out.append(pytest.param(fn, sql, id=name))
    return out


PAIRS = _pairs()
_CONS = {}


def _con(folder):
    if folder not in _CONS:
        _CONS[folder] = duckdb_over(f"{data_root()}/{folder}")
    return _CONS[folder]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_sql(spark, job, sql, folder):
    df = job(spark, f"{data_root()}/{folder}")
    assert_same(df, _con(folder), sql)
