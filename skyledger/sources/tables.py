"""Copy-on-write tables with pending edits, so that a small change rewrites few files.

Inserts, updates and deletes are row-level operations, so they only need to be applied to the files
that contain an affected row. All other files remain part of the table unchanged. Inserts affect no
stored rows and therefore rewrite no files.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame

from skyledger.functions.columns import Names, to_column_names
from skyledger.plans import edits
from skyledger.plans.joins import union_by_name
from skyledger.plans.staging import stage
from skyledger.sources.files import Files, plain_path

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Edit:
    """A row-level edit: `apply` performs it, and `reach`, if set, selects the rows it may change."""

    apply: Transform
    reach: Transform | None = None


@dataclass(frozen=True)
class Table:
    """The rows stored in `files` plus any `unwritten` rows, with the `pending` edits applied.

    Tables are immutable; each edit returns a new one. Use `Store.publish` to write a table.
    """

    files: Files
    unwritten: DataFrame | None = None
    pending: tuple[Edit, ...] = ()

    @classmethod
    def of(cls, rows: "DataFrame | Table") -> "Table":
        """Wrap a DataFrame as a table of unwritten rows. A `Table` is returned unchanged."""
        if isinstance(rows, Table):
            return rows
        return cls(Files(rows.sparkSession, rows.schema.toNullable().toDDL()), rows)

    @cached_property
    def rows(self) -> DataFrame:
        """The table's rows with all pending edits applied."""
        if self.unwritten is None:
            base_df = self.files.rows
        else:
            base_df = (
                self.files.rows.union(self.unwritten)
                if self.files.paths
                else self.unwritten
            )
        return reduce(lambda df, edit: edit.apply(df), self.pending, base_df)

    @cached_property
    def row_count(self) -> int:
        """The number of `rows`, computed on first access."""
        return self.rows.count()

    def insert(self, rows: DataFrame, **values: str) -> "Table":
        """Insert `rows`; see `edits.insert_rows`."""
        return self._then(partial(edits.insert_rows, rows=rows, **values))

    def update(
        self, changes: DataFrame, on: Names, by_id: bool = False, **values: str
    ) -> "Table":
        """Update the rows that match `changes` on the join keys; see `edits.update_rows`."""
        join_keys = to_column_names(on)
        return self._then(
            partial(
                edits.update_rows, changes=changes, on=join_keys, by_id=by_id, **values
            ),
            lambda df: df.join(changes.select(join_keys), join_keys, "left_semi"),
        )

    def delete(self, keys: DataFrame) -> "Table":
        """Delete the rows that match a row of `keys` on all of its columns."""
        return self._then(
            partial(edits.delete_rows, keys=keys),
            lambda df: df.join(keys, keys.columns, "left_semi"),
        )

    def update_where(self, condition: Column, **values: str) -> "Table":
        """Set columns to SQL expressions over the old values where `condition` is true."""
        return self._then(
            partial(edits.update_where, condition=condition, **values),
            lambda df: df.where(condition),
        )

    def delete_where(self, condition: Column) -> "Table":
        """Delete the rows where `condition` is true. Rows where it is null are kept."""
        return self._then(
            partial(edits.delete_where, condition=condition),
            lambda df: df.where(condition),
        )

    def settled(self) -> "Table":
        """Apply pending edits, keeping unaffected files and moving all other rows to `unwritten`."""
        if not self.pending:
            return self
        affected, unaffected = self._split(self._touched_files)
        has_inserts = any(edit.reach is None for edit in self.pending)
        if not (affected.paths or has_inserts or self.unwritten is not None):
            return Table(unaffected)
        return Table(unaffected, replace(self, files=affected).rows)

    def staged(self) -> "Table":
        """Like `settled`, but materialize the unwritten rows to keep later query plans short."""
        table = self.settled()
        return (
            table
            if table.unwritten is None
            else Table(table.files, stage(table.unwritten))
        )

    def merging(self, paths: Collection[str]) -> "Table":
        """Mark the files at `paths` for compaction into fewer, larger files."""
        to_compact, retained = self._split(lambda: paths)
        return Table(
            retained,
            Table(to_compact, self.unwritten).rows.hint("rebalance"),
            self.pending,
        )

    def reached_since(self, base: "Table", key: Names) -> tuple[DataFrame, DataFrame]:
        """Return the rows of `base` affected by later updates and deletes, as (before, after)."""
        new_edits = [edit for edit in self.pending[len(base.pending) :] if edit.reach]
        before_df = union_by_name(
            edit.reach(base.rows) for edit in new_edits
        ).dropDuplicates(to_column_names(key))
        return before_df, reduce(lambda df, edit: edit.apply(df), new_edits, before_df)

    def unshared_rows(self, other: "Table") -> tuple[DataFrame, DataFrame] | None:
        """Return each table's rows outside their shared files, or None if neither has any."""
        tables = [self.settled(), other.settled()]
        shared_files = tables[0].files.names() & tables[1].files.names()
        if shared_files:
            tables = [
                Table(table.files.split(shared_files)[1], table.unwritten)
                for table in tables
            ]
        if any(table.files.paths or table.unwritten is not None for table in tables):
            return tables[0].rows, tables[1].rows
        return None

    def _then(
        self, transform: Transform, row_filter: Transform | None = None
    ) -> "Table":
        return replace(self, pending=(*self.pending, Edit(transform, row_filter)))

    def _split(
        self, select_paths: Callable[[], Collection[str]]
    ) -> tuple[Files, Files]:
        """Split the files into (selected, remaining). If they cannot be split, all are selected."""
        if not self.files.paths or self.files.listing is None:
            return self.files, replace(self.files, paths=())
        return self.files.split(select_paths())

    def _touched_files(self) -> set[str]:
        """Find the files that contain an affected row, scanning only the edits' key columns.

        The first edit to change a row sees its stored values, so every edit's filter can be
        evaluated against the stored rows. One filter runs ahead of the others: in a large batch it
        matches every file, and the remaining joins can be skipped.
        """
        all_files = self.files.names()
        row_filters = [edit.reach for edit in self.pending if edit.reach]
        if not row_filters:
            return set()
        if len(all_files) < 2:
            return all_files
        affected = self._reached_files(row_filters[:1])
        if affected != all_files and row_filters[1:]:
            affected |= self._reached_files(row_filters[1:])
        return affected

    def _reached_files(self, row_filters: list[Transform]) -> set[str]:
        """Collect the files with a matching row, at most those the driver has already listed."""
        all_files = self.files.names()
        stored_df = self.files.rows_with_file("_file")
        matched_df = union_by_name(
            row_filter(stored_df).select("_file") for row_filter in row_filters
        )
        affected = {plain_path(file) for (file,) in matched_df.distinct().collect()}
        if not affected <= all_files:
            raise RuntimeError(
                f"{min(affected - all_files)} is not among the table's listed files"
            )
        return affected
