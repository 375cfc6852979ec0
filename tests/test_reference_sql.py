"""Every batch plan with reference SQL matches it, on clean and odd tables."""

import pytest

from tidepool.plans import batch, reference_sql, reference_sql_names

from .compare import assert_same
from .conftest import tables

JSON_COLUMNS = {
    "canal_route": ["value"],
    "maxwell_route": ["value"],
    "canal_resume_from_ledger": ["value"],
    "maxwell_resume_from_ledger": ["value"],
    "cdc_table_snapshot": ["row_json"],
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference(spark, name, folder):
    tables_dir = tables(folder)
    df = getattr(batch, name)(spark, tables_dir)
    assert_same(df, tables_dir, reference_sql(name), JSON_COLUMNS.get(name, ()))
