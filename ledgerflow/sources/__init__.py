"""Where data comes from and goes to: the landing folder (``landing``),
statement files and tables (``statements``), connections (``connections``)
and the remote bank-data service (``remote``)."""
