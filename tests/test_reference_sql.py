"""Every batch job whose result SQL can state exactly, compared with that SQL in DuckDB.

Each job runs on Spark over the small table set and over the odd set (nulls,
repeated rows, repeated keys); the same tables are registered as DuckDB views and
the job's reference SQL is run on them. Rows are compared as multisets, floats
to a relative tolerance of 1e-6.
"""

from __future__ import annotations

import pytest

from cinerank.oracles import ORACLE_SQL
from cinerank.plans import batch
from sql_compare import compare, duckdb_connection

NAMES = sorted(ORACLE_SQL)


@pytest.fixture(scope="module")
def connections(tiny, odd):
    cons = {"tiny": duckdb_connection(tiny), "odd": duckdb_connection(odd)}
    yield cons
    for c in cons.values():
        c.close()


@pytest.mark.parametrize("table_set", ["tiny", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, connections, tiny, odd, name, table_set):
    base = tiny if table_set == "tiny" else odd
    job = getattr(batch, name)
    problems = compare(job(spark, base), connections[table_set], ORACLE_SQL[name])
    assert not problems, "\n".join(problems)
