"""Load spreadsheet files into one typed table."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldmill.functions.jobs import cached, run_concurrently
from foldmill.functions.sqltext import quoted
from foldmill.sources.files import checkpointed
from foldmill.sources.inference import (
    KINDS,
    SheetColumn,
    infer_columns,
    build_typed_table,
    extract_typed_values,
)
from foldmill.sources.store import Store
from foldmill.sources.workbooks import (
    SheetLayout,
    file_keys,
    extract_typed_rows,
    parse_workbooks,
    unreadable_files,
)


def ingest(files_df: DataFrame, sheet_layout: SheetLayout, store: Store) -> DataFrame:
    """Write the parsed data rows to `workbook_rows` and quarantine failed files in `unreadable_files`.

    Each row carries its source file's key columns and its row number in that file as `sheet_row`.
    """
    with cached(parse_workbooks(files_df, sheet_layout.headers)) as records_df:
        rows_df = store.write_table(
            "workbook_rows", extract_typed_rows(records_df, sheet_layout)
        )
        store.write_table("unreadable_files", unreadable_files(records_df))
    return rows_df


@dataclass(frozen=True)
class InferredSheets:
    """Spreadsheet data in wide format (`table`, keyed by `keys`) and long format (`values`)."""

    keys: list[str]
    columns: list[SheetColumn]
    table: DataFrame
    values: DataFrame

    def with_booleans_as_text(self) -> DataFrame:
        """Return the table with boolean columns cast to strings, so they are treated as categorical."""
        boolean_columns = [
            column.name for column in self.columns if column.kind == "boolean"
        ]
        return self.table.withColumns(
            {name: F.col(quoted(name)).cast("string") for name in boolean_columns}
        )


def ingest_inferred(
    files_df: DataFrame, store: Store, reserved_names: Iterable[str] = ()
) -> InferredSheets:
    """Load files using schema inference. Inferred column names never collide with `reserved_names`.

    Writes the typed table to `workbook_rows` and its column types and counts to `columns`. Quarantines
    failed files in `unreadable_files` and values that do not match their column's type in `misfit_values`.
    """
    records_df = checkpointed(parse_workbooks(files_df))
    columns = infer_columns(records_df, reserved_names)
    values_df = extract_typed_values(records_df, columns)
    value_columns = [f"{kind}_value" for kind in KINDS]
    invalid_df = values_df.where(
        " AND ".join(f"{name} IS NULL" for name in value_columns)
    ).drop(*value_columns)
    rows_df, *_ = run_concurrently(
        store.spark,
        lambda: store.write_table(
            "workbook_rows", build_typed_table(records_df, columns)
        ),
        lambda: store.write_table("unreadable_files", unreadable_files(records_df)),
        lambda: store.write_table("misfit_values", invalid_df),
        lambda: store.write_json("columns", [asdict(column) for column in columns]),
    )
    return InferredSheets(
        [*file_keys(files_df), "sheet_row"],
        columns,
        rows_df,
        values_df.drop("stored_text"),
    )
