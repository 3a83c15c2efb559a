"""Paths and column definitions for the grading lab's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldmill.sources.workbooks import SheetLayout

# Maps each shape measure's spreadsheet header to its column name, in table order.
SHAPE_HEADERS = {
    "Area": "area",
    "Perimeter": "perimeter",
    "MajorAxisLength": "major_axis_length",
    "MinorAxisLength": "minor_axis_length",
    "AspectRatio": "aspect_ratio",
    "Eccentricity": "eccentricity",
    "ConvexArea": "convex_area",
    "EquivDiameter": "equiv_diameter",
    "Extent": "extent",
    "Solidity": "solidity",
    "Roundness": "roundness",
    "Compactness": "compactness",
    "ShapeFactor1": "shape_factor_1",
    "ShapeFactor2": "shape_factor_2",
    "ShapeFactor3": "shape_factor_3",
    "ShapeFactor4": "shape_factor_4",
}
SHAPE_MEASURES = tuple(SHAPE_HEADERS.values())
MEASURES = (*SHAPE_MEASURES, "moisture", "crack_count")
TEXT_FEATURES = ("station", "coat")
TARGET = "variety"
SHEET_LAYOUT = SheetLayout(numbers=SHAPE_HEADERS, texts={"Class": TARGET})


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(table_path(data_dir, table_name))
