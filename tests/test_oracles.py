"""Each job against its DuckDB statement, on the smallest tables and on the
small tables with nulls, repeated rows and repeated keys."""

import pytest

from tests.compare import assert_same, duck
from tests.oracles import ORACLES


@pytest.fixture(scope="module")
def connections(data_dir):
    return {name: duck(f"{data_dir}/{name}") for name in ("sf0.001", "odd")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, data_dir, connections, name, folder):
    job, sql = ORACLES[name]
    assert_same(job(spark, f"{data_dir}/{folder}"), connections[folder], sql)
