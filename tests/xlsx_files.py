"""Build minimal XLSX files for the tests."""

import io
import zipfile
from xml.sax.saxutils import escape

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
PACKAGE_XMLNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


class Raw(str):
    """Raw XML inserted after a cell's reference attribute, such as 't="e"><v>#N/A</v>'."""


def _build_relationships_xml(*relationships):
    elements = "".join(
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    return f"<Relationships {PACKAGE_XMLNS}>{elements}</Relationships>"


def _build_cell_xml(value, shared_strings):
    if isinstance(value, Raw):
        return value
    if isinstance(value, bool):
        return f't="b"><v>{int(value)}</v>'
    if not isinstance(value, str):
        return f"><v>{value!r}</v>"
    text_xml = f'<t xml:space="preserve">{escape(value)}</t>'
    if shared_strings is None:
        return f't="inlineStr"><is>{text_xml}</is>'
    shared_strings.append(f"<si>{text_xml}</si>")
    return f't="s"><v>{len(shared_strings) - 1}</v>'


def _to_column_letters(index):
    return (_to_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def build_workbook(rows, shared=True, sheet_end="</sheetData></worksheet>") -> bytes:
    """Build a workbook with `rows` in its first tab, stored as sheet2.xml. None values become blank cells."""
    shared_strings = [] if shared else None
    rows_xml = "".join(
        f'<row r="{row_number}">'
        + "".join(
            f'<c r="{_to_column_letters(col_index)}{row_number}" {_build_cell_xml(value, shared_strings)}</c>'
            for col_index, value in enumerate(row)
            if value is not None
        )
        + "</row>"
        for row_number, row in enumerate(rows, start=1)
    )
    other_rows_xml = '<row r="9"><c><v>1</v></c></row>'
    sheets_xml = '<sheet name="Data" sheetId="2" r:id="b"/><sheet name="Other" sheetId="1" r:id="a"/>'
    relationships = [
        ("a", "worksheet", "worksheets/sheet1.xml"),
        ("b", "worksheet", "/xl/worksheets/sheet2.xml"),
    ]
    parts = {
        "_rels/.rels": _build_relationships_xml(
            ("a", "officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/worksheets/sheet1.xml": f"<worksheet {MAIN}><sheetData>{other_rows_xml}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {MAIN}><sheetData>{rows_xml}{sheet_end}",
    }
    if shared:
        relationships.append(("c", "sharedStrings", "sharedStrings.xml"))
        parts["xl/sharedStrings.xml"] = f"<sst {MAIN}>{''.join(shared_strings)}</sst>"
    parts["xl/_rels/workbook.xml.rels"] = _build_relationships_xml(*relationships)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
