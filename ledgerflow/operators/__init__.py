"""Reusable DataFrame operators: transaction flattening and load rules
(``transactions``), whole-document checks (``documents``), the import ledger
(``ledger``), write policies (``merge``) and enrichment (``enrich``)."""
