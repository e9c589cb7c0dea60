"""Document-feed projections against reference SQL, on tables whose
documents repeat no key (DuckDB keeps the first of repeated keys, the loads
keep the last)."""

import pytest

from ledgerflow.plans import accounts as AC
from ledgerflow.plans import liabilities as LI
from ledgerflow.plans.reference_sql import reference_sql
from tests.compare import diff

CASES = [
    (AC.category_levels, "category_list_levels"),
    (AC.accounts_flatten, "account_records"),
    (LI.credit_liabilities_flatten, "credit_elements"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[1] for c in CASES])
def test_document_projection_matches_reference(spark, data_dir, scale, query, sql):
    tables = f"{data_dir}/{scale}"
    problem = diff(query(spark, tables), tables, reference_sql(sql))
    assert problem is None, problem
