"""Write policies as set operations over versions of a keyed row.

Loading files one at a time with per-row statements and loading them all at
once give the same tables when every row carries its arrival order ``ord``
(import id, then position in the file, then position in each nested list):

* replace with history: the last version of a key is current; every earlier
  version is archived under the import id of the version that replaced it;
* upsert: the last version overwrites all attributes; creation time is kept;
* first write wins: the first version is kept, later ones never change it;
* append: every row is kept.

Each policy is one shuffle on the business key.  First/last-per-key use a
grouped ``min_by``/``max_by`` whose partial aggregate runs map-side, so a key
repeated in a large share of rows is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Rows of keys or file names (about 100 bytes each) that every task may hold for a join.
FEW_ROWS = 500_000


def if_few(lookup: DataFrame, rows: int | None = None) -> DataFrame:
    """``lookup``, to be sent to every task of a join if it has at most ``FEW_ROWS`` rows.

    The wide rows joined with it then stay where they are; a larger one is
    shuffled with them.  ``rows`` is its number of rows if that is known; otherwise
    they are counted, so ``lookup`` should be cheap to compute."""
    return F.broadcast(lookup) if (lookup.count() if rows is None else rows) <= FEW_ROWS else lookup


def with_successor(versions: DataFrame, key: list[str], order: list[str],
                   successor_of: str = "import_id", name: str = "next_import_id") -> DataFrame:
    """Add the ``successor_of`` value of the next version of the same key in
    ``order`` (null for the last, current version)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return versions.withColumn(name, F.lead(successor_of).over(w))


def first_per_key(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The row that comes first in ``order`` for each key."""
    return _pick(rows, key, order, F.min_by)


def last_per_key(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The row that comes last in ``order`` for each key."""
    return _pick(rows, key, order, F.max_by)


def _pick(rows: DataFrame, key: list[str], order: list[str], chooser) -> DataFrame:
    payload = [c for c in rows.columns if c not in key]
    picked = rows.groupBy(*key).agg(
        chooser(F.struct(*payload), F.struct(*order)).alias("_row"))
    return picked.select(*key, *[F.col("_row")[c].alias(c) for c in payload]).select(*rows.columns)


def split_stored(stored_current: DataFrame, batch_versions: DataFrame, key: list[str]):
    """Split a stored current table against a batch of new versions.

    Returns ``(kept, superseded)``: stored rows whose key the batch does not
    touch pass through unchanged, and stored rows whose key it does are
    returned with ``replaced_by``, the import id of the batch's first version
    of that key (the import that archives them).  Only the touched keys meet
    in a join, so untouched stored rows are never windowed again.
    """
    first_new = (batch_versions.groupBy(*key)
                 .agg(F.min(F.struct("import_id", "pos")).alias("_first"))
                 .select(*key, F.col("_first")["import_id"].alias("replaced_by")))
    kept = stored_current.join(first_new, key, "left_anti")
    superseded = stored_current.join(first_new, key)
    return kept, superseded


def upsert(stored: DataFrame, batch: DataFrame, key: list[str], attributes: list[str],
           created: str | None = None, updated: str | None = None) -> DataFrame:
    """Overwrite every attribute of stored rows present in ``batch`` (nulls
    included, chosen by presence, not by ``coalesce``), keep the others, and
    keep the stored creation time."""
    s = stored.select(*key, *[F.col(c).alias(f"_s_{c}") for c in stored.columns if c not in key],
                      F.lit(True).alias("_in_s"))
    b = batch.select(*key, *[F.col(c).alias(f"_b_{c}") for c in batch.columns if c not in key],
                     F.lit(True).alias("_in_b"))
    j = s.join(b, key, "full_outer")
    in_b = F.coalesce(F.col("_in_b"), F.lit(False))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    cols = [F.when(in_b, F.col(f"_b_{c}")).otherwise(F.col(f"_s_{c}")).alias(c) for c in attributes]
    if created:
        cols.append(F.when(in_s, F.col(f"_s_{created}")).otherwise(F.col(f"_b_{created}")).alias(created))
    if updated:
        cols.append(F.when(in_b, F.col(f"_b_{updated}")).otherwise(F.col(f"_s_{updated}")).alias(updated))
    return j.select(*key, *cols)
