"""Uploaded features and workbook sites placed in regions. All files, names and regions are made up for the tests."""

import io
import zipfile

import pytest
from mapweave.sources.xlsx import sheet_rows

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows, strings=""):
    """A workbook whose first sheet in order is stored as the second file. Rows are lists of cell elements."""
    sheet = "".join(f'<row r="{n}">{"".join(cells)}</row>' for n, cells in enumerate(rows, 1))
    files = {"xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{LINKS}"><sheets><sheet name="b" r:id="r2"/><sheet name="a" r:id="r1"/></sheets></workbook>',
             "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
             '<Relationship Id="r1" Target="worksheets/sheet1.xml"/><Relationship Id="r2" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
             "xl/worksheets/sheet1.xml": f"<worksheet {MAIN}><sheetData/></worksheet>",
             "xl/worksheets/sheet2.xml": f"<worksheet {MAIN}><sheetData>{sheet}</sheetData></worksheet>",
             "xl/sharedStrings.xml": f"<sst {MAIN}>{strings}</sst>"}
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, text in files.items():
            archive.writestr(name, text)
    return out.getvalue()


def text(ref, value):
    return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'


def number(ref, value):
    return f'<c r="{ref}"><v>{value}</v></c>'


HEADER = [text("A1", "lat"), text("B1", "lon"), text("C1", "value")]
SITES = workbook([HEADER, [number("A2", "5E-1"), number("B2", "1"), number("C2", "2.5")], [number("A3", ".5"), number("B3", "1"), '<c r="C3" t="e"><v>#N/A</v></c>'],
                  [number("A4", "0.5"), '<c r="B4" t="str"><f>A1</f><v>3</v></c>', number("C4", "1e1"), text("D4", "beyond the header")],
                  [number("A5", "9"), number("B5", "9")], [number("A6", "9"), text("B6", "east")]])


def test_cells_as_text():
    strings = "<si><t>plain</t></si><si><r><t>two </t></r><r><t>runs</t></r><rPh><t>reading</t></rPh></si>"
    content = workbook([['<c r="B1" t="s"><v>1</v></c>', '<c r="D1" t="s"><v>0</v></c>'], [number("A2", "1.5E-7"), '<c r="B2" t="e"><v>#REF!</v></c>']], strings)
    assert sheet_rows(content) == [[None, "two runs", None, "plain"], ["0.00000015", None]]


@pytest.fixture()
def base(spark, scratch_dir):
    regions = [(2, "DISTRICT", "East", None, "POLYGON((2 0,4 0,4 1,2 1,2 0))"), (1, "DISTRICT", "West", None, "POLYGON((0 0,2 0,2 1,0 1,0 0))"),
               (3, "DISTRICT", None, None, None), (4, "STATE", "All", None, "POLYGON((0 0,4 0,4 4,0 4,0 0))"), (5, "PINCODE", "x", "077", "POLYGON((0 0,1 0,1 1,0 1,0 0))")]
    spark.createDataFrame(regions, "region_id int, level string, name string, code string, boundary string").write.parquet(f"{scratch_dir}/boundaries.parquet")
    books = [(1, SITES), (2, b"no archive"), (3, workbook([[text("A1", "name")], [text("A2", "x")]])), (4, workbook([])), (5, workbook([HEADER])), (6, None)]
    spark.createDataFrame(books, "workbook_id bigint, content binary").write.parquet(f"{scratch_dir}/workbooks.parquet")
    lines = ["name,geometry", 'a,"POLYGON((0 0,2 0,2 1,0 1,0 0))"', "b,", 'c,"LINESTRING(0 0,3 0,3 1)"', "d,POINT(9 9)"]
    spark.createDataFrame([(7, "csv", "\n".join(lines))], "upload_id bigint, file_type string, body string").write.parquet(f"{scratch_dir}/uploads.parquet")
    return scratch_dir
