"""Every job with reference SQL returns the same rows as that SQL, at two scales."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
import importlib

from tests.conftest import data_root
from tickerflow.plans.reference import reference_sql

MODULES = ("news", "prices", "earnings", "listings", "ingest", "articles", "models")


def job(name):
    for module_name in MODULES:
        module = importlib.import_module(f"tickerflow.plans.{module_name}")
        fn = getattr(module, name, None)
        # A module may also import an operator of the same name.
        if callable(fn) and fn.__module__ == module.__name__:
            return fn
    raise LookupError(name)


SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    df = job(name)(spark, sf001)
    assert_same_rows(df, sf001, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, name):
    odd = data_root() / "odd"
    if not odd.exists():
        pytest.skip("no odd-row tables beside the test data")
    root = str(odd)
    df = job(name)(spark, root)
    assert_same_rows(df, root, SQL[name])
