"""The jobs: one module per feed (``transactions``, ``liabilities``,
``recurring``, ``accounts``, ``assets``, ``investments``), stored run-by-run
loads (``stored``), the landing folder (``landing``), statements
(``statements``), reports (``reports``, ``crossfeed``, ``models``) and the
refresh job (``refresh``).  Each job takes ``(spark, tables_dir)``; the
``.sql`` files beside them state some results in DuckDB SQL for the tests."""
