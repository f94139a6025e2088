"""Every job with reference SQL must return exactly the SQL's rows at sf0.01."""

from __future__ import annotations

import importlib
import os

import pytest

from tests.compare import data_dir, diff, duck, duck_rows, spark_rows

ORACLE_MODULES = ["sensors", "reports", "payments", "applog", "warehouse"]


def _cases():
    for m in ORACLE_MODULES:
        sql_mod = importlib.import_module(f"marketflow.jobs.{m}_sql")
        for name, sql in sql_mod.ORACLES.items():
            yield pytest.param(m, name, sql, id=name)


DATASETS = os.environ.get("ORACLE_DATASETS", "sf0.01,odd").split(",")
_cons: dict = {}


def _con(ds):
    if ds not in _cons:
        _cons[ds] = duck(data_dir(ds))
    return _cons[ds]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("module,name,sql", list(_cases()))
def test_matches_reference_sql(spark, dataset, module, name, sql):
    jobs = importlib.import_module(f"marketflow.jobs.{module}")
    job = getattr(jobs, name)
    got = spark_rows(job(spark, data_dir(dataset)))
    want = duck_rows(_con(dataset), sql)
    if dataset == "sf0.01":
        assert got, "empty result"
    assert got == want, diff(got, want)
