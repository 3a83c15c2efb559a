"""Ingest new labelled data from spreadsheets and inspector-confirmed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldmill.operators.records import get_latest_per_key, upsert_if_newer
from foldmill.plans.ingestion import ingest, ingest_inferred
from foldmill.queries.inputs import SPECIMEN_KEYS, specimens
from foldmill.sources.files import checkpointed, glob_paths
from foldmill.sources.lab import SHEET_LAYOUT, TARGET, read_table, table_path
from foldmill.sources.store import Store
from foldmill.sources.workbooks import read_workbook_files, schema_report
from foldmill.streaming.tables import UpsertTable


def workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `workbooks` table, keyed by `workbook_id`, or fall back to XLSX files, keyed by `file_name`."""
    if glob_paths(spark, table_path(data_dir, "workbooks")):
        return read_table(spark, data_dir, "workbooks").select("workbook_id", "content")
    return read_workbook_files(spark, data_dir)


def ingest_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest all uploaded spreadsheets into one typed table, quarantining unreadable files with a reason."""
    return ingest(workbook_files(spark, data_dir), SHEET_LAYOUT, Store(spark, out_dir))


def ingest_inferred_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest spreadsheets with an unknown schema, inferring each column's type by majority vote.

    Publishes the wide table and returns the values in long format.
    """
    return ingest_inferred(
        workbook_files(spark, data_dir), Store(spark, out_dir)
    ).values


def workbook_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each spreadsheet's headers, inferred types and non-missing counts to detect schema drift."""
    return schema_report(workbook_files(spark, data_dir))


def training_table(store: Store) -> UpsertTable:
    """Return the persisted specimens table maintained by `merge_confirmed_readings`. Use `read()` to load it."""
    return UpsertTable(store, "specimens", SPECIMEN_KEYS)


def merge_confirmed_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each specimen's latest confirmed reading into the persisted training table.

    The `training_table` in `out_dir` is initialized from the lab's specimens. Changed rows are committed atomically,
    so an interrupted merge leaves the previous version readable. `action` records each row's merge outcome.
    """
    table = training_table(Store(spark, out_dir))
    if not table.next_batch_id():
        table.upsert(specimens(spark, data_dir), 0)
    confirmed_df = read_table(spark, data_dir, "intake_readings").where(
        f"{TARGET} IS NOT NULL"
    )
    latest_df = get_latest_per_key(
        confirmed_df, SPECIMEN_KEYS, ["measured_at", "reading_id"]
    )
    existing_df = table.read(matching=confirmed_df.select(*SPECIMEN_KEYS))
    changes_df = checkpointed(
        upsert_if_newer(existing_df, latest_df, SPECIMEN_KEYS, "measured_at").where(
            "action != 'kept'"
        )
    )
    table.upsert(changes_df.drop("action"), table.next_batch_id())
    actions_df = changes_df.select(*SPECIMEN_KEYS, "action")
    return (
        table.read()
        .join(actions_df, list(SPECIMEN_KEYS), "left")
        .fillna("kept", "action")
    )
