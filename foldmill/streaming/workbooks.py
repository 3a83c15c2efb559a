"""Streaming ingestion of spreadsheet files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from foldmill.functions.jobs import cached, run_concurrently
from foldmill.sources.store import Store
from foldmill.sources.workbooks import (
    SheetLayout,
    file_keys,
    build_file_ledger,
    extract_typed_rows,
    parse_workbooks,
    unreadable_files,
)
from foldmill.streaming import runner
from foldmill.streaming.tables import AppendTable


@dataclass
class WorkbookLoader:
    """Appends each file's data to `rows` and one audit record to `ledger`; unreadable files go to `quarantine`.

    Data rows keep the `keys` that identify their source file. The ledger also keeps any other file metadata columns.
    """

    store: Store
    sheet: SheetLayout
    target: str
    keys: Sequence[str]

    def __post_init__(self) -> None:
        self.rows = AppendTable(self.store, "workbook_rows")
        self.quarantine = AppendTable(self.store, "unreadable_files")
        self.ledger = AppendTable(self.store, "workbook_ledger")

    def start(
        self, files_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the ingestion query. `files_df` is a streaming DataFrame with the key columns and `content`."""
        return runner.start(
            files_df.writeStream.foreachBatch(self._load),
            self.store,
            "workbooks",
            trigger_interval,
        )

    def _load(self, files_df: DataFrame, batch_id: int) -> None:
        metadata_columns = [
            name for name in file_keys(files_df) if name not in self.keys
        ]
        with cached(parse_workbooks(files_df, self.sheet.headers)) as parsed_df:
            run_concurrently(
                files_df.sparkSession,
                lambda: self.rows.append(
                    extract_typed_rows(parsed_df, self.sheet).drop(*metadata_columns),
                    batch_id,
                ),
                lambda: self.quarantine.append(unreadable_files(parsed_df), batch_id),
            )
            # Write the ledger last, so any file it lists is guaranteed to be in the other tables.
            self.ledger.append(
                build_file_ledger(parsed_df, self.sheet, self.target), batch_id
            )
