"""Every report with a DuckDB statement returns the same rows as that statement."""

import pytest

from logtally.plans import jobs
from logtally.reference_sql import reference_sql
from tests.conftest import duck, norm, same_rows, sort_key

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    ours = sorted((tuple(norm(x) for x in r) for r in getattr(jobs, name)(spark, tables_dir).collect()), key=sort_key)
    theirs = sorted((tuple(norm(x) for x in r) for r in duck(tables_dir).sql(SQL[name]).fetchall()), key=sort_key)
    assert same_rows(ours, theirs), f"{name}: {len(ours)} rows against {len(theirs)}"


def test_columns_have_documented_types(spark, sf001):
    df = jobs.slow_paths(spark, sf001)
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "string", "bigint", "double", "double", "double", "double", "bigint", "double", "double", "double",
    ]
    df = jobs.suspicious_ips(spark, sf001, threshold=10)
    assert df.schema["is_suspicious"].dataType.simpleString() == "boolean"
    assert df.schema["last_seen"].dataType.simpleString() == "timestamp"
