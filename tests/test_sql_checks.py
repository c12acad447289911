"""Each job with a DuckDB statement returns the same rows as that statement.

The comparison runs over the small table of odd rows (nulls, repeated rows,
repeated ids), where the cell rules are most likely to differ.
"""

from __future__ import annotations

import importlib
import os

import pytest

from compare import same_rows
from conftest import TABLES, data_dir

MODULES = ["counts", "audits", "profiles", "validation", "reshape", "series", "spatial", "episodes"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"blotter.plans.{m}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if callable(getattr(mod, name, None)):
                    out.append((m, name))
    return out


@pytest.fixture(scope="module")
def odd_folder():
    root = os.path.dirname(data_dir("sf0.001"))
    odd = os.path.join(root, "odd")
    return odd if os.path.isdir(odd) else data_dir("sf0.001")


@pytest.fixture(scope="module")
def odd_duck(odd_folder):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(odd_folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("module,name", _cases())
def test_job_matches_sql(spark, odd_folder, odd_duck, module, name):
    mod = importlib.import_module(f"blotter.plans.{module}")
    df = getattr(mod, name)(spark, odd_folder)
    ok, got, exp = same_rows(df, odd_duck, getattr(mod, name.upper() + "_SQL"))
    assert ok, (len(got), len(exp), [r for r in got if r not in set(exp)][:3], [r for r in exp if r not in set(got)][:3])
