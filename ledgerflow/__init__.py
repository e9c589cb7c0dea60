"""ledgerflow: bank-feed ingestion and reporting on Spark.

Landed JSON deliveries of accounts, transactions, credit liabilities,
recurring payments, asset reports and categories are normalised into typed
tables, each file is loaded once with row-level lineage, current and
historical versions are kept by set-based merges, statement lines are
prepared for batched enrichment, and reports run over the result, in batch
or with Structured Streaming.
"""

__version__ = "0.1.0"
