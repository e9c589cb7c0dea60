"""Spark results against the reference SQL run by DuckDB over the same tables."""

import pytest

from ledgerflow.plans import stored
from ledgerflow.plans import transactions as TX
from ledgerflow.plans.reference_sql import reference_sql
from tests.compare import diff

CASES = [
    (stored.transactions_load, "current_transactions"),
    (TX.transactions_history, "transaction_history"),
    (TX.counterparties_current, "current_counterparties"),
    (TX.counterparties_history, "counterparty_history"),
    (TX.import_register, "transaction_import_ledger"),
    (TX.file_atomic_reject, "rejected_transaction_files"),
    (TX.record_validation, "transaction_rule_breaches"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference(spark, data_dir, scale, query, sql):
    tables = f"{data_dir}/{scale}"
    problem = diff(query(spark, tables), tables, reference_sql(sql))
    assert problem is None, problem
