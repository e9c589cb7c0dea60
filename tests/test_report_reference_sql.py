"""Reports over the transaction load against their reference SQL."""

import pytest

from ledgerflow.plans import reports as RP
from ledgerflow.plans.reference_sql import reference_sql
from tests.compare import diff

CASES = [
    (RP.account_activity, "account_activity"),
    (RP.transaction_summary_by_bank, "bank_transaction_summary"),
    (RP.date_window_filter, "lookback_window"),
    (RP.table_preview, "first_transactions_by_id"),
    (RP.transaction_versions, "transaction_version_counts"),
    (RP.transactions_as_of_import, "transactions_after_import"),
    (RP.delivery_changes, "delivery_change_counts"),
    (RP.transaction_summary, "transaction_file_summary"),
    (RP.iso_dates_encode, "iso_rendered_dates"),
    (RP.monthly_spending_by_category, "monthly_spending"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[1] for c in CASES])
def test_report_matches_reference(spark, data_dir, scale, query, sql):
    tables = f"{data_dir}/{scale}"
    problem = diff(query(spark, tables), tables, reference_sql(sql))
    assert problem is None, problem
