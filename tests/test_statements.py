"""Jobs against SQL statements over the same input tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from voltmart.plans import queries
from voltmart.plans import sql

STATEMENTS = sql.names()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_statement(spark, folder, name):
    d = data_dir(folder)
    got = getattr(queries, name)(spark, d)
    con = duck(d)
    rel = con.sql(sql.statement(name))
    assert got.columns == rel.columns, f"{got.columns} vs {rel.columns}"
    assert_same_rows([tuple(r) for r in got.collect()], rel.fetchall())
