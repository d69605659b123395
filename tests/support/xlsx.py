"""Builds minimal .xlsx workbooks in memory."""

from __future__ import annotations

import io
from datetime import date
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Styles: 1 = built-in date, 2 = custom date, 3 = custom number with 'd' and 'y' in a literal.
_STYLES_XML = f"""<styleSheet {_MAIN_XMLNS}><numFmts>
<numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>
<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/>
</numFmts><cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


class RawCell(str):
    """Raw XML following a cell's reference attribute, for cells plain values cannot express."""


def build_workbook(
    sheets: dict[str, dict[int, list]], shared_strings: bool = True
) -> bytes:
    """Build a workbook from {sheet name: {row number: values}} in tab order. None omits a cell."""
    strings: list[str] = []

    def render_cell(value: object) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, date):
            return f' s="1"><v>{(value - date(1899, 12, 30)).days}</v>'
        if not isinstance(value, str):
            return f"><v>{value}</v>"
        strings.append(f"<t>{escape(value)}</t>")
        if shared_strings:
            return f' t="s"><v>{len(strings) - 1}</v>'
        return f' t="inlineStr"><is>{strings[-1]}</is>'

    def render_row(row_no: int, values: list) -> str:
        columns = ["A" * (i // 26) + chr(ord("A") + i % 26) for i in range(len(values))]
        populated = [
            (col, value)
            for col, value in zip(columns, values, strict=True)
            if value is not None
        ]
        cells = "".join(
            f'<c r="{col}{row_no}"{render_cell(value)}</c>' for col, value in populated
        )
        return f'<row r="{row_no}">{cells}</row>'

    # Number the worksheet parts in reverse tab order to simulate reordered sheets.
    parts = list(zip(range(len(sheets), 0, -1), sheets, strict=True))
    sheets_xml = "".join(f'<sheet name="{name}" r:id="id{n}"/>' for n, name in parts)
    rels_xml = "".join(
        f'<Relationship Id="id{n}" Target="worksheets/s{n}.xml"/>' for n, _ in parts
    )
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for n, name in parts:
            data = f"<sheetData>{''.join(render_row(*item) for item in sheets[name].items())}</sheetData>"
            archive.writestr(
                f"xl/worksheets/s{n}.xml",
                f"<worksheet {_MAIN_XMLNS}>{data}</worksheet>",
            )
        strings_xml = "".join(f"<si>{text}</si>" for text in strings)
        workbook_xml = f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr("xl/styles.xml", _STYLES_XML)
        if shared_strings:
            archive.writestr(
                "xl/sharedStrings.xml", f"<sst {_MAIN_XMLNS}>{strings_xml}</sst>"
            )
    return buffer.getvalue()
