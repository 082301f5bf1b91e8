"""Every query with reference SQL returns exactly the rows DuckDB computes, at two scales and on the odd data."""

import pytest

from civicflow import queries as q
from civicflow.oracles import ORACLE_SQL
from tests.compare import duck, same_rows


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    d = f"{data_root}/{folder}"
    ok, why = same_rows(getattr(q, name)(spark, d), duck(d, ORACLE_SQL[name]))
    assert ok, why
