"""Every job with reference SQL returns the same rows as that SQL over the same tables."""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import assert_same_rows

MODULES = ("customers", "reports", "funnel", "panel", "ingest", "forecasting")


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"demandcast.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and hasattr(mod, name[:-4].lower()):
                yield pytest.param(mod, name[:-4].lower(), getattr(mod, name), id=f"{m}.{name[:-4].lower()}")


@pytest.mark.parametrize("mod,job,sql", list(_cases()))
def test_job_matches_sql(spark, sf001, mod, job, sql):
    assert_same_rows(getattr(mod, job)(spark, sf001), sql, sf001)
