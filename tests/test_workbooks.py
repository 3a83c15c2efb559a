"""Tests for workbook ingestion. The corrupt files used here are synthetic."""

import contextlib
import html
import io
import random
import re
import zipfile

import numpy as np
import pandas as pd
import pytest

from foldmill.functions.frames import create_local_df
from foldmill.plans.ingestion import ingest, ingest_inferred
from foldmill.queries import loading, preparation
from foldmill.sources import xlsx
from foldmill.sources.lab import SHAPE_HEADERS
from foldmill.sources.workbooks import SheetLayout, read_workbook_files, schema_report
from tests import by_hand
from tests.helpers import read_pandas, to_pandas
from tests.xlsx_files import Raw, build_workbook

SHEET_LAYOUT = SheetLayout(numbers={"A": "a", "B": "b"}, texts={"Class": "variety"})
ERROR = Raw('t="e"><v>#DIV/0!</v>')


def make_files_df(spark, *contents):
    return create_local_df(spark, enumerate(contents), "id int, content binary")


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("shared", [True, False])
def test_cells_are_typed_by_header(spark, store, shared):
    rich_text_cell = Raw(
        't="inlineStr"><is><r><t>two </t></r><r><t>runs</t></r><rPh><t>guide</t></rPh></is>'
    )
    content = build_workbook(
        [
            ["Class", "A", "a", "A", None, "Remark"],
            ["Éla ", 1.5, 9, 9],
            [],
            ["NA", "-2.50"],
            [ERROR, ERROR],
            ["", True],
            [None, None, None, None, "under no header"],
            [7, "1d"],
            [rich_text_cell, Raw("><f>1+1</f><v>2</v>")],
            ["<&>", "NaN"],
            ["", None],
        ],
        shared,
    )
    assert collect_sorted_rows(
        ingest(make_files_df(spark, content), SHEET_LAYOUT, store).drop("id")
    ) == [
        (2, 1.5, None, "Éla "),
        (4, -2.5, None, "NA"),
        (5, None, None, None),
        (6, None, None, None),
        (7, None, None, None),
        (8, None, None, "7"),
        (9, 2.0, None, "two runs"),
        (10, None, None, "<&>"),
    ]


def test_large_sheet_round_trips_exactly(spark, store):
    rng = random.Random(3)
    rows = [
        (rng.uniform(-1, 1) * 10 ** rng.randint(-30, 30), float(i), f"class {i % 7}")
        for i in range(9_000)
    ]
    content = build_workbook(
        [[None] * 30 + list(row) for row in [("A", "B", "Class"), *rows]]
    )
    assert collect_sorted_rows(
        ingest(make_files_df(spark, content), SHEET_LAYOUT, store)
    ) == [(0, i + 2, *row) for i, row in enumerate(rows)]


def test_unreadable_files_are_skipped_with_recorded_reason(spark, store):
    valid_file = build_workbook([["A"], [1]])
    corrupt_files = [
        b"",
        b"A;B\n1;2",
        valid_file[:150],
        build_workbook([["A"], *[[1]] * 5_000], sheet_end="<row"),
    ]
    ingested_df = ingest(
        make_files_df(
            spark,
            *corrupt_files,
            valid_file,
            valid_file,
            build_workbook([["A"]]),
            build_workbook([]),
        ),
        SHEET_LAYOUT,
        store,
    )
    assert collect_sorted_rows(ingested_df.select("id", "a")) == [(4, 1.0), (5, 1.0)]
    reasons = dict(store.read_table("unreadable_files").collect())
    assert sorted(reasons) == [0, 1, 2, 3] and all(reasons.values())


def test_random_corruption_raises_only_known_parse_errors():
    rng = random.Random(5)
    valid_file = build_workbook([["A", "Class"], [1.5, "x"]])
    for _ in range(3_000):
        corrupt_file = bytearray(valid_file)
        for offset in rng.sample(range(len(valid_file)), 2):
            corrupt_file[offset] = rng.randrange(256)
        try:
            list(xlsx.iter_sheet_rows(bytes(corrupt_file)))
        except xlsx.PARSE_ERRORS:
            continue


def test_ingests_directory_with_inferred_schema(spark, store, tmp_path):
    (tmp_path / "in" / "bench 1").mkdir(parents=True)
    (tmp_path / "in" / "one.xlsx").write_bytes(
        build_workbook([["x.1", "Class"], [1, "a"], ["see log", "b"], [2, "a"]])
    )
    (tmp_path / "in" / "bench 1" / "two.XLSX").write_bytes(
        build_workbook([["Class", "X.1"], ["c", 3]])
    )
    (tmp_path / "in" / "notes.txt").write_text("not a workbook")
    files_df = read_workbook_files(spark, str(tmp_path / "in"))
    df = ingest_inferred(files_df, store).table
    assert (
        df.dtypes[2:] == [("Class", "string"), ("X.1", "double"), ("x.1_2", "double")]
        and df.count() == 4
    )
    assert collect_sorted_rows(
        loading.ingest_workbooks(spark, str(tmp_path / "in")).select("variety")
    ) == list(zip("aabc"))
    (tmp_path / "empty").mkdir()
    for name in "absent", "empty":
        with pytest.raises(FileNotFoundError):
            loading.ingest_workbooks(spark, str(tmp_path / name))


def test_schema_report_infers_each_type(spark):
    content = build_workbook(
        [
            ["whole", "gap", "flag", "half flag", "text", "none", None, 2024],
            [1, 1, True, True, "x", "NA", 1, 0.5],
            ["2.0", "NA", False, None, 1, ERROR, 1, "1e3"],
        ]
    )
    assert collect_sorted_rows(
        schema_report(make_files_df(spark, content, build_workbook([["only"]]), b""))
    ) == [
        (0, 1, "whole", "bigint", 2, 2),
        (0, 2, "gap", "double", 2, 1),
        (0, 3, "flag", "boolean", 2, 2),
        (0, 4, "half flag", "string", 2, 1),
        (0, 5, "text", "string", 2, 2),
        (0, 6, "none", "double", 2, 0),
        (0, 8, "2024", "double", 2, 2),
        (1, 1, "only", "string", 0, 0),
    ]


def parse_sheet_with_regex(content):
    """Parse the first sheet into {row: {column letters: (type, text)}} without using an XML parser."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        rf'Id="{rel_id}"[^>]*Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        r"<t[^>]*>([^<]*)</t>", parts.get("xl/sharedStrings.xml", "")
    )
    cell_pattern = r'<c r="([A-Z]+)(\d+)"(?: t="(\w+)")?>(?:<v>|<is><t[^>]*>)([^<]+)'
    rows = {}
    for col_letters, row_number, cell_type, text in re.findall(
        cell_pattern, parts[f"xl/{sheet_path}"]
    ):
        rows.setdefault(int(row_number), {})[col_letters] = cell_type, html.unescape(
            shared_strings[int(text)] if cell_type == "s" else text
        )
    return rows


def test_sample_workbooks_match_reference_parser(spark, sample_dir):
    expected_rows, expected_counts = [], []
    for workbook in read_pandas(sample_dir, "workbooks").itertuples():
        if not zipfile.is_zipfile(io.BytesIO(workbook.content)):
            continue
        rows = parse_sheet_with_regex(workbook.content)
        columns = {text: col_letters for col_letters, (_, text) in rows.pop(1).items()}
        for row_number, row in rows.items():
            *measures, label = (
                row.get(columns.get(header), ("e", ""))
                for header in [*SHAPE_HEADERS, "Class"]
            )
            values = [
                (
                    float(text)
                    if cell_type not in ("b", "e") and text[0].isdigit()
                    else None
                )
                for cell_type, text in measures
            ]
            expected_rows.append(
                (
                    workbook.workbook_id,
                    row_number,
                    *values,
                    None if label[0] == "e" else label[1],
                )
            )
        for header, col_letters in columns.items():
            cells = [row[col_letters] for row in rows.values() if col_letters in row]
            n_non_null = sum(
                cell_type != "e" and text != "NA" for cell_type, text in cells
            )
            expected_counts.append(
                (workbook.workbook_id, header, len(rows), n_non_null)
            )
    assert collect_sorted_rows(loading.ingest_workbooks(spark, sample_dir)) == sorted(
        expected_rows
    )
    report_df = loading.workbook_schema_report(spark, sample_dir)
    assert collect_sorted_rows(report_df.drop("position", "inferred_type")) == sorted(
        expected_counts
    )


def write_workbooks(spark, output_dir, *workbooks):
    make_files_df(spark, *workbooks).toDF("workbook_id", "content").write.parquet(
        f"{output_dir}/workbooks.parquet"
    )
    return str(output_dir)


def test_infers_columns_and_majority_types_across_files(spark, store, tmp_path):
    first_rows = [
        ["n", "half", "flag", "n", "none"],
        [1.5, 1, True, "second n"],
        ["-2e1", "x", False],
        [" 3", "NA", 1, None, ERROR],
    ]
    second_rows = [
        ["flag", None, "n"],
        ["NA", "under no header"],
        [],
        [None, None, 4],
        [None, None, "1e999"],
    ]
    input_dir = write_workbooks(
        spark,
        tmp_path,
        build_workbook(first_rows),
        build_workbook(second_rows, shared=False),
        b"not a workbook",
    )
    assert collect_sorted_rows(
        loading.ingest_inferred_workbooks(spark, input_dir, store.root)
    ) == [
        (0, 2, "flag", "boolean", None, True, None),
        (0, 2, "half", "text", None, None, "1"),
        (0, 2, "n", "numeric", 1.5, None, None),
        (0, 3, "flag", "boolean", None, False, None),
        (0, 3, "half", "text", None, None, "x"),
        (0, 3, "n", "numeric", -20.0, None, None),
        (0, 4, "flag", "boolean", None, None, None),
        (0, 4, "n", "numeric", None, None, None),
        (1, 4, "n", "numeric", 4.0, None, None),
        (1, 5, "n", "numeric", None, None, None),
    ]
    assert collect_sorted_rows(store.read_table("workbook_rows")) == [
        (0, 2, True, "1", 1.5, None),
        (0, 3, False, "x", -20.0, None),
        (0, 4, None, None, None, None),
        (1, 2, None, None, None, None),
        (1, 4, None, None, 4.0, None),
        (1, 5, None, None, None, None),
    ]
    report = [
        (column["header"], column["kind"], column["n_filled"])
        for column in store.read_json("columns")
    ]
    assert report == [
        ("flag", "boolean", 2),
        ("half", "text", 2),
        ("n", "numeric", 3),
        ("none", "text", 0),
    ]
    assert collect_sorted_rows(
        store.read_table("misfit_values").select("stored_text")
    ) == [(" 3",), ("1",), ("1e999",)]
    assert collect_sorted_rows(
        store.read_table("unreadable_files").select("workbook_id")
    ) == [(2,)]


def test_preprocesses_inferred_schema_with_text_or_numeric_target(
    spark, store, tmp_path
):
    rows = [
        ["Class", "label", "Size", "sparse", "ok"],
        ["b", "x", 10, 1, True],
        ["a", "y", 30, None, False],
        [None, "z"],
    ]
    input_dir = write_workbooks(spark, tmp_path, build_workbook(rows))
    assert collect_sorted_rows(
        preparation.preprocess_inferred_workbooks(spark, input_dir, store.root)
    ) == [
        (0, 2, 1.0, [-1.0], ["ok_true"]),
        (0, 3, 0.0, [1.0], ["label_y"]),
    ]
    assert list(store.read_json("preprocessor")["cleaner"]["dropped"]) == ["sparse"]
    assert collect_sorted_rows(
        store.read_table("unlabelled_rows").select("sheet_row")
    ) == [(4,)]

    assert collect_sorted_rows(
        preparation.preprocess_inferred_workbooks(
            spark, input_dir, store.root, target="Size"
        )
    ) == [
        (0, 2, 10.0, [], ["Class_b", "ok_true"]),
        (0, 3, 30.0, [], ["label_y"]),
    ]
    assert collect_sorted_rows(store.read_table("features")) == [
        (0, 2, 1, 0, 1, 10.0),
        (0, 3, 0, 1, 0, 30.0),
    ]
    assert store.read_json("preprocessor")["labels"]["classes"] == [10, 30]
    with pytest.raises(ValueError, match="no spreadsheet has the column size"):
        preparation.preprocess_inferred_workbooks(spark, input_dir, target="size")


def test_preprocessing_rejects_sheets_without_data_rows(spark, tmp_path):
    with pytest.raises(ValueError, match="no rows"):
        preparation.preprocess_inferred_workbooks(
            spark, write_workbooks(spark, tmp_path, build_workbook([["Class", "x"]]))
        )


def test_sample_preprocessing_matches_reference_implementation(spark, sample_dir):
    rows = {}
    replacements = {
        (xlsx.BOOLEAN, "0"): "false",
        (xlsx.BOOLEAN, "1"): "true",
        (xlsx.TEXT, "NA"): None,
    }
    for workbook in read_pandas(sample_dir, "workbooks").itertuples():
        with contextlib.suppress(*xlsx.PARSE_ERRORS):
            (_, headers), *data_rows = xlsx.iter_sheet_rows(workbook.content)
            for row_number, cells in data_rows:
                values = {
                    col_index: replacements.get(cell, cell[1])
                    for col_index, cell in cells.items()
                    if cell[0] != xlsx.ERROR
                }
                rows[workbook.workbook_id, row_number] = {
                    header: values.get(col_index)
                    for col_index, (_, header) in headers.items()
                }
    reference = (
        pd.DataFrame.from_dict(rows, orient="index").dropna(subset="Class").sort_index()
    )
    numeric_features = reference[sorted(SHAPE_HEADERS)].apply(
        pd.to_numeric, errors="coerce"
    )
    categories = {
        name: sorted(set(reference[name].dropna()))[1:]
        for name in ("Checked", "Remark")
    }

    actual = to_pandas(
        preparation.preprocess_inferred_workbooks(spark, sample_dir),
        "workbook_id",
        "sheet_row",
    )
    assert list(zip(actual.workbook_id, actual.sheet_row)) == list(reference.index)
    assert actual.label.tolist() == (reference.Class.rank(method="dense") - 1).tolist()
    assert list(map(list, actual.active_indicators)) == [
        [f"{name}_{row[name]}" for name in categories if row[name] in categories[name]]
        for _, row in reference.iterrows()
    ]
    np.testing.assert_allclose(
        np.stack(actual.features),
        by_hand.fit_preprocessor(numeric_features)(numeric_features),
        atol=1e-10,
    )
