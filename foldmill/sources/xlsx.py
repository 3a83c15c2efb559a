"""Read raw cell values from the first sheet of an XLSX file. Type casting is left to Spark."""

from __future__ import annotations

import io
import lzma
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

NUMBER, TEXT, BOOLEAN, ERROR = "n", "s", "b", "e"

# Exceptions that the zip and XML readers raise for truncated, corrupt, encrypted or non-XLSX content.
PARSE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

Cells = dict[int, tuple[str, str]]


def iter_sheet_rows(content: bytes) -> Iterator[tuple[int, Cells]]:
    """Yield (row_number, {column: (kind, text)}) for each non-empty row, omitting empty cells.

    Row and column numbers are 1-based. The sheet is streamed and never fully loaded into memory.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_path, shared_strings = _find_first_sheet(archive)
        column_cache: dict[str, int] = {}
        row_number = 0
        for row, namespace in _iter_elements(archive, sheet_path, "row"):
            row_number = int(row.get("r", row_number + 1))
            cells, column = {}, 0
            for cell in row:
                letters = cell.get("r", "").rstrip("0123456789")
                if letters and letters not in column_cache:
                    column_cache[letters] = _column_number(letters)
                column = column_cache[letters] if letters else column + 1
                kind, text = cell.get("t", NUMBER), cell.findtext(namespace + "v")
                if kind == "inlineStr":
                    text = _parse_rich_text(cell.find(namespace + "is"), namespace)
                elif kind == TEXT and text:
                    text = shared_strings[int(text)]
                if text:
                    cells[column] = (
                        kind if kind in (NUMBER, BOOLEAN, ERROR) else TEXT,
                        text,
                    )
            if cells:
                yield row_number, cells


def _find_first_sheet(archive: zipfile.ZipFile) -> tuple[str, list[str]]:
    """Return the archive path of the first sheet in tab order, and the workbook's shared strings."""
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    rels = _read_relationships(archive, workbook_path)
    sheets = ElementTree.fromstring(archive.read(workbook_path)).findall(
        "{*}sheets/{*}sheet"
    )
    (rel_id,) = (value for name, value in sheets[0].items() if name.endswith("}id"))
    string_items = (
        _iter_elements(archive, rels["sharedStrings"], "si")
        if "sharedStrings" in rels
        else ()
    )
    return rels[rel_id], [
        _parse_rich_text(item, namespace) for item, namespace in string_items
    ]


def _read_relationships(archive: zipfile.ZipFile, part_path: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship ID and the last segment of the type URI."""
    part_dir, file_name = posixpath.split(part_path)
    rels = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(part_dir, "_rels", f"{file_name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(part_dir, rel.attrib["Target"])
        ).lstrip("/")
        rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = target
    return rels


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, tag_name: str
) -> Iterator[tuple[ElementTree.Element, str]]:
    """Yield each `tag_name` element with its namespace prefix, clearing the element after it is consumed."""
    tag_suffix = "}" + tag_name
    with archive.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag_suffix):
                yield element, element.tag.removesuffix(tag_name)
                element.clear()


def _parse_rich_text(item: ElementTree.Element | None, namespace: str) -> str:
    """Concatenate the plain text and any rich text runs, excluding phonetic guides."""
    elements = () if item is None else (item, *item.findall(namespace + "r"))
    return "".join(element.findtext(namespace + "t", "") for element in elements)


def _column_number(letters: str) -> int:
    return sum(
        (int(letter, 36) - 9) * 26**power
        for power, letter in enumerate(reversed(letters))
    )
