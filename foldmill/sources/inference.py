"""Schema inference for spreadsheets with an unknown layout.

Operates on the output of `parse_workbooks` called without a header list. Headers are matched exactly across files.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldmill.functions.frames import collect_at_most, make_unique_column_names
from foldmill.functions.sqltext import is_finite, literal, quoted
from foldmill.sources.workbooks import NOT_AVAILABLE, cell_number_sql, record_keys
from foldmill.sources.xlsx import BOOLEAN, ERROR

# Limits the table width, since every distinct header becomes a column.
MAX_HEADERS = 2_000

KINDS = ("numeric", "boolean", "text")

_NUMBER = cell_number_sql("cell.kinds", "cell.texts")
# Parse each cell that has a header as numeric, boolean and text. Errors, blanks and the string NA become null.
_CELLS = f"""
    transform(filter(arrays_zip(headers, kinds, texts), cell -> cell.headers IS NOT NULL), cell -> named_struct(
        'header', cell.headers,
        'numeric', get(filter(array({_NUMBER}), number -> {is_finite("number")}), 0),
        'boolean', IF(cell.kinds = '{BOOLEAN}', cell.texts IN ('1', 'true'), NULL),
        'text', IF(cell.kinds != '{ERROR}' AND cell.texts != '{NOT_AVAILABLE}', cell.texts, NULL)))"""


@dataclass(frozen=True)
class SheetColumn:
    """An inferred column: its header, output `name`, type, and counts of all values and those matching the type."""

    header: str
    name: str
    kind: str
    n_values: int
    n_filled: int


def infer_columns(
    records_df: DataFrame, reserved_names: Iterable[str] = ()
) -> list[SheetColumn]:
    """Infer one column per header, sorted by code point.

    A column is numeric or boolean if more than half of its values are, and text otherwise. It is named after
    its header unless that collides with another column or with one of `reserved_names`.
    """
    count_exprs = (
        F.count_if(F.expr(f"sheet_row > 1 AND {kind} IS NOT NULL")) for kind in KINDS
    )
    counts_df = _cells(records_df).groupBy("header").agg(*count_exprs)
    header_stats = sorted(collect_at_most(counts_df, MAX_HEADERS, "different headers"))
    used_names = [
        *records_df.selectExpr(*record_keys(records_df), "sheet_row").columns,
        *reserved_names,
    ]
    columns = []
    for name, (header, *counts) in zip(
        make_unique_column_names([row.header for row in header_stats], used_names),
        header_stats,
        strict=True,
    ):
        kind_counts = dict(zip(KINDS, counts, strict=True))
        kind = next(
            (kind for kind in KINDS if 2 * kind_counts[kind] > kind_counts["text"]),
            "text",
        )
        columns.append(
            SheetColumn(header, name, kind, kind_counts["text"], kind_counts[kind])
        )
    return columns


def build_typed_table(
    records_df: DataFrame, columns: Sequence[SheetColumn]
) -> DataFrame:
    """Return one row per non-empty data row and one column per header. Missing or mistyped values are null."""
    rows_df = records_df.where("sheet_row > 1").selectExpr(
        *record_keys(records_df), "sheet_row", f"{_CELLS} AS _cells"
    )
    cell_map_df = rows_df.withColumn(
        "_cells", F.map_from_arrays("_cells.header", "_cells")
    )
    value_exprs = (
        f"_cells[{literal(column.header)}].{column.kind} AS {quoted(column.name)}"
        for column in columns
    )
    return cell_map_df.selectExpr(*record_keys(records_df), "sheet_row", *value_exprs)


def extract_typed_values(
    records_df: DataFrame, columns: Sequence[SheetColumn]
) -> DataFrame:
    """Return one row per value with its `header`, the column's `kind` and its `stored_text`.

    The typed value is in `numeric_value`, `boolean_value` or `text_value`; all are null on a type mismatch.
    """
    kind_map_sql = f"CAST({literal({column.header: column.kind for column in columns})} AS MAP<STRING, STRING>)"
    values_df = (
        _cells(records_df)
        .where("sheet_row > 1 AND text IS NOT NULL")
        .withColumn("kind", F.expr(f"{kind_map_sql}[header]"))
    )
    value_exprs = (
        f"IF(kind = '{kind}', {kind}, NULL) AS {kind}_value" for kind in KINDS
    )
    return values_df.selectExpr(
        *record_keys(records_df),
        "sheet_row",
        "header",
        "kind",
        *value_exprs,
        "text AS stored_text",
    )


def _cells(records_df: DataFrame) -> DataFrame:
    return records_df.selectExpr(
        *record_keys(records_df), "sheet_row", f"inline({_CELLS})"
    )
