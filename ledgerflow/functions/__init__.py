"""Column-level helpers: fixed-point money, UTC wall time, ISO text, category
paths and directions (``columns``); JSON readability and key presence
(``json_text``); dense sequence numbers computed in parallel (``sequence``)."""
