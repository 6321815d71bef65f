"""Look up stored rows by a batch's keys without shuffling or scanning the whole table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidewatch.operators.combine import null_safe_join
from sidewatch.storage.store import Snapshot, Table

# Maximum number of values pushed down to the Parquet reader to skip non-matching pages.
MAX_PUSHDOWN_VALUES = 200


def read_matching_rows(snapshot: Snapshot, table: Table, keys: DataFrame) -> DataFrame:
    """Return the table's unmerged rows that match ``keys``, using a null-safe semi join.

    Every column of ``keys`` is a join key, and the table's ``sort_by`` column must be one of them.
    """
    return null_safe_join(
        pruned_scan(snapshot, table, keys), keys.distinct(), keys.columns, "left_semi"
    )


def pruned_scan(snapshot: Snapshot, table: Table, keys: DataFrame) -> DataFrame:
    """Scan unmerged rows, pushing down a filter on the ``sort_by`` values in ``keys``.

    The filter is skipped for small tables or too many values, so non-matching rows may be returned.
    """
    df = snapshot.read_unmerged(table)
    if snapshot.is_large(table):
        values = [
            row[0]
            for row in keys.select(table.sort_by)
            .distinct()
            .take(MAX_PUSHDOWN_VALUES + 1)
        ]
        if len(values) <= MAX_PUSHDOWN_VALUES:
            sort_col = F.col(table.sort_by)
            matches_key = sort_col.isin(
                [value for value in values if value is not None]
            )
            df = df.filter(
                matches_key | sort_col.isNull() if None in values else matches_key
            )
    return df
