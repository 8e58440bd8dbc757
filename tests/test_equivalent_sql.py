"""Test that every job with an equivalent SQL statement returns the same schema and rows as that SQL."""

import pytest

from matchlake.equivalent_sql import equivalent_sql
from matchlake.jobs import JOBS
from tests.brute_force import ReferenceWarehouse
from tests.support import assert_rows

STATEMENTS = equivalent_sql()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_equivalent_sql(spark, input_dir, name):
    expected = ReferenceWarehouse(input_dir).sql(STATEMENTS[name])
    result = JOBS[name](spark, input_dir)

    assert result.columns == expected.column_names
    assert result.limit(0).toArrow().schema.types == expected.schema.types
    assert_rows(result, expected.to_pylist())
