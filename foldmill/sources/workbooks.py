"""Parse a collection of spreadsheet files into typed tables.

Each input row holds one file in a binary `content` column. Tasks parse one file at a time into rows
of raw cell text; all downstream processing uses Spark SQL.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from foldmill.functions.frames import spread
from foldmill.functions.sqltext import count_true, literal, quoted
from foldmill.sources.files import glob_paths
from foldmill.sources.xlsx import (
    BOOLEAN,
    ERROR,
    NUMBER,
    TEXT,
    PARSE_ERRORS,
    iter_sheet_rows,
)

DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Placeholder that users enter for a missing value.
NOT_AVAILABLE = "NA"

_ROWS_PER_BATCH = 4_096
_RECORD_TYPES = {
    "sheet_row": pa.int32(),
    "kinds": pa.list_(pa.string()),
    "texts": pa.list_(pa.string()),
    "positions": pa.list_(pa.int32()),
    "headers": pa.list_(pa.string()),
    "problem": pa.string(),
}


@dataclass(frozen=True)
class SheetLayout:
    """Maps a sheet's numeric and text headers to output column names."""

    numbers: Mapping[str, str]
    texts: Mapping[str, str]

    @property
    def headers(self) -> list[str]:
        return [*self.numbers, *self.texts]


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Read an XLSX file, or a directory of them recursively, as `file_name` and `content` columns."""
    if not glob_paths(spark, path):
        raise FileNotFoundError(path)
    files_df = spark.read.load(
        path,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.[xX][lL][sS][xX]",
    )
    if files_df.select("path").isEmpty():
        raise FileNotFoundError(f"no XLSX files in {path}")
    return files_df.selectExpr("path AS file_name", "content")


def file_keys(files_df: DataFrame) -> list[str]:
    """Return the key columns that identify a file and are propagated to each of its rows."""
    return [name for name in files_df.columns if name != "content"]


def parse_workbooks(
    files_df: DataFrame, headers: Sequence[str] | None = None
) -> DataFrame:
    """Parse `content` into one record per sheet row, with cell types in `kinds` and raw values in `texts`.

    The arrays are aligned with `headers`, using the leftmost column for a duplicate header. If `headers` is
    omitted, the sheet's own headers are used and included in each record, with duplicates set to null.
    Every file has exactly one record with `sheet_row` 1, which holds the headers and their `positions`,
    or the parse error in `problem` if the file is unreadable.
    """
    key_cols = file_keys(files_df)

    def parse_partition(batches):
        buffer, n_buffered_rows = [], 0
        for batch in batches:
            for index, content in enumerate(batch["content"]):
                for columns in _parse_record_batches(content.as_py(), headers):
                    key_batch = batch.select(key_cols).take(
                        np.full(len(columns[0]), index)
                    )
                    buffer.append(
                        pa.record_batch(
                            [*key_batch.columns, *columns], [*key_cols, *_RECORD_TYPES]
                        )
                    )
                    n_buffered_rows += len(columns[0])
                    if n_buffered_rows >= _ROWS_PER_BATCH:
                        yield pa.concat_batches(buffer)
                        buffer, n_buffered_rows = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    schema = StructType(
        [
            *(files_df.schema[key] for key in key_cols),
            *from_arrow_schema(pa.schema(_RECORD_TYPES)),
        ]
    )
    return spread(files_df).mapInArrow(parse_partition, schema)


def _parse_record_batches(
    content: bytes, headers: Sequence[str] | None
) -> list[list[pa.Array]]:
    """Parse a file into columnar batches. Any parse error replaces all its rows with a single error record."""
    try:
        records = _iter_records(content, headers)
        return [
            _columns(batch)
            for batch in iter(
                lambda: list(itertools.islice(records, _ROWS_PER_BATCH)), []
            )
        ]
    except PARSE_ERRORS as error:
        return [
            _columns([(1, None, None, None, None, f"{type(error).__name__}: {error}")])
        ]


def _iter_records(content: bytes, headers: Sequence[str] | None) -> Iterator[tuple]:
    rows = iter_sheet_rows(content)
    first_row = next(rows, (1, {}))
    leading_rows = [first_row] if first_row[0] == 1 else [(1, {}), first_row]
    header_by_position = {
        column: text for column, (_, text) in sorted(leading_rows[0][1].items())
    }
    first_positions = {
        text: column for column, text in reversed(header_by_position.items())
    }
    positions = (
        list(header_by_position)
        if headers is None
        else [first_positions.get(header) for header in headers]
    )
    sheet_headers = (
        [
            text if first_positions[text] == pos else None
            for pos, text in header_by_position.items()
        ]
        if headers is None
        else None
    )
    prev_row_number = 0
    for row_number, cells in itertools.chain(leading_rows, rows):
        if row_number <= prev_row_number:
            raise ValueError(f"row {row_number} follows row {prev_row_number}")
        prev_row_number = row_number
        selected_cells = [cells.get(position, (None, None)) for position in positions]
        kinds = [kind for kind, _ in selected_cells]
        texts = [text for _, text in selected_cells]
        yield row_number, kinds, texts, (
            positions if row_number == 1 else None
        ), sheet_headers, None


def _columns(records: list[tuple]) -> list[pa.Array]:
    columns = zip(*records, strict=True)
    return [
        pa.array(values, arrow_type)
        for values, arrow_type in zip(columns, _RECORD_TYPES.values(), strict=True)
    ]


def cell_number_sql(kind_expr: str, text_expr: str) -> str:
    """Build SQL that casts a numeric cell or decimal string to DOUBLE and returns null otherwise."""
    is_numeric = f"{kind_expr} = '{NUMBER}' OR {kind_expr} = '{TEXT}' AND {text_expr} RLIKE {literal(DECIMAL_PATTERN)}"
    return f"IF({is_numeric}, try_cast({text_expr} AS DOUBLE), NULL)"


def record_keys(records_df: DataFrame) -> list[str]:
    """Return the quoted names of the key columns that identify a record's source file."""
    return [quoted(name) for name in records_df.columns if name not in _RECORD_TYPES]


def _cast_cells(records_df: DataFrame, layout: SheetLayout) -> DataFrame:
    numbers_sql = f"transform(slice(texts, 1, {len(layout.numbers)}), (text, i) -> {cell_number_sql('kinds[i]', 'text')})"
    text_cols = enumerate(layout.texts.values(), start=len(layout.numbers))
    return records_df.selectExpr("*", f"{numbers_sql} AS _numbers").selectExpr(
        *record_keys(records_df),
        "sheet_row",
        "problem AS _problem",
        *(
            f"_numbers[{index}] AS {quoted(name)}"
            for index, name in enumerate(layout.numbers.values())
        ),
        *(
            f"IF(kinds[{index}] != '{ERROR}', texts[{index}], NULL) AS {quoted(name)}"
            for index, name in text_cols
        ),
    )


def extract_typed_rows(records_df: DataFrame, layout: SheetLayout) -> DataFrame:
    """Return typed data rows from records parsed with `layout.headers`. Cells of the wrong type are null."""
    return _cast_cells(records_df.where("sheet_row > 1"), layout).drop("_problem")


def unreadable_files(records_df: DataFrame) -> DataFrame:
    """Return the files that failed to parse, with the error in `reason`."""
    return records_df.where("problem IS NOT NULL").selectExpr(
        *record_keys(records_df), "problem AS reason"
    )


def build_file_ledger(
    records_df: DataFrame, layout: SheetLayout, target_col: str
) -> DataFrame:
    """Return one row per file with its `status` and counts of rows, labelled rows and missing numeric values."""
    null_count_sql = count_true(
        f"{quoted(name)} IS NULL" for name in layout.numbers.values()
    )
    return (
        _cast_cells(records_df, layout)
        .groupBy(*record_keys(records_df))
        .agg(
            F.expr("IF(count(_problem) = 0, 'loaded', 'unreadable') AS status"),
            F.expr("count_if(sheet_row > 1) AS n_rows"),
            F.expr(
                f"count_if(sheet_row > 1 AND {quoted(target_col)} IS NOT NULL) AS n_labelled"
            ),
            F.expr(f"sum(IF(sheet_row > 1, {null_count_sql}, 0)) AS n_missing"),
        )
    )


def _column_counts(files_df: DataFrame) -> DataFrame:
    """Count the values of each type per file and header cell."""
    records_df = parse_workbooks(files_df)
    key_cols = record_keys(records_df)
    is_value = f"sheet_row > 1 AND kind != '{ERROR}' AND text != '{NOT_AVAILABLE}'"
    cells_df = (
        records_df.selectExpr("*", "posexplode(texts) AS (slot, text)")
        .selectExpr(
            *key_cols,
            "slot",
            "sheet_row",
            "text",
            "kinds[slot] AS kind",
            "positions[slot] AS position",
        )
        .selectExpr(
            "*",
            f"{is_value} AS is_value",
            f"IF(sheet_row > 1, {cell_number_sql('kind', 'text')}, NULL) AS number",
        )
    )
    return cells_df.groupBy(*key_cols, "slot").agg(
        F.max("position").alias("position"),
        F.expr("max(IF(sheet_row = 1, text, NULL)) AS header"),
        F.expr("count_if(sheet_row > 1) AS n_rows"),
        F.expr("count_if(is_value) AS n_present"),
        F.expr("count(number) AS n_numbers"),
        F.expr("count_if(number % 1 = 0) AS n_whole"),
        F.expr(f"count_if(is_value AND kind = '{BOOLEAN}') AS n_booleans"),
    )


def schema_report(files_df: DataFrame) -> DataFrame:
    """Return the inferred type, row count and non-missing count per file and header cell."""
    inferred_type_sql = """
        CASE WHEN n_rows = 0 THEN 'string'
             WHEN n_whole = n_rows THEN 'bigint'
             WHEN n_booleans = n_rows THEN 'boolean'
             WHEN n_numbers = n_present THEN 'double'
             ELSE 'string' END"""
    return _column_counts(files_df).selectExpr(
        *map(quoted, file_keys(files_df)),
        "position",
        "header",
        f"{inferred_type_sql} AS inferred_type",
        "n_rows",
        "n_present",
    )
