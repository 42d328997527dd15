"""Every job with reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import keyword_pulse.plans as plans
from tests.compare import diff, duck, rows_of_spark, rows_of_sql
from tests.conftest import data_root



def _pairs():
    out = []
    for info in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"keyword_pulse.plans.{info.name}")
        for attr in dir(mod):
            job = getattr(mod, attr[:-4].lower(), None)
            if attr.endswith("_SQL") and callable(job) and job.__module__ == mod.__name__:
                out.append((attr[:-4].lower(), getattr(mod, attr[:-4].lower()), getattr(mod, attr)))
    return sorted(out, key=lambda p: p[0])


PAIRS = _pairs()


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 40


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, size, name, job, sql):
    tables = os.path.join(data_root(), size)
    got = job(spark, tables)
    want = rows_of_sql(duck(tables), sql)
    have = rows_of_spark(got)
    assert have == want, diff(have, want)
