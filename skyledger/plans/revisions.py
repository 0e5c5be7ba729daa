"""Merge-on-read tables for iterative updates that write only the changed rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from skyledger.plans.joins import union_by_name
from skyledger.plans.staging import discard, stage


class MergeOnReadTable:
    """An immutable `base` table plus staged revisions that replace its rows by `key`."""

    def __init__(self, base: DataFrame, key: str):
        self._first = base
        self._key = key
        self._revisions: DataFrame | None = None

    def rows(
        self, pushdown: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Return the current rows. The result is valid only until the next call to `revise`.

        `pushdown` is applied before any shuffle. It must be a row-wise transformation, such as a
        filter or projection, and must preserve the key column.
        """
        if self._revisions is None:
            return pushdown(self._first)
        revised_keys = self._revisions.where("_is_key").select(self._key)
        revised_rows = self._revisions.where("_is_key IS NULL").select(
            self._first.columns
        )
        return (
            pushdown(self._first)
            .join(revised_keys, self._key, "left_anti")
            .unionByName(pushdown(revised_rows))
        )

    def revise(self, keys: DataFrame, rows: DataFrame) -> None:
        """Replace all rows whose key is in `keys` with `rows`. `keys` must be distinct."""
        previous_revisions = self._revisions
        new_revisions = [rows, keys.selectExpr(self._key, "true AS _is_key")]
        if previous_revisions is None:
            self._revisions = stage(union_by_name(new_revisions))
        else:
            self._revisions = stage(
                union_by_name(
                    [
                        *new_revisions,
                        previous_revisions.join(keys, self._key, "left_anti"),
                    ]
                )
            )
            discard(previous_revisions)
