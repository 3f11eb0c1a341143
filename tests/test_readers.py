"""Round trips of the raw export readers on files written here.

The file contents are made up for the test: a reference instrument's
semicolon text export and a platform telemetry CSV.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from thermocline.sources.reference import accepted_samples, read_reference_export
from thermocline.sources.telemetry import clean_fixes, read_telemetry_csv

REFERENCE_EXPORT = """//<Creator>made-up instrument export</Creator>
//<Comment>two comment lines, then a header</Comment>
Type;Cruise;Station;yyyy-mm-ddThh:mm:ss.sss;Lon;Lat;time_ISO8601;TEMP [degC];QV
C;CR01;St Ørsted ;2024-11-05T21:28:00;-138.0;52.0;2024-11-05T21:28:00.000Z;12.5000;1
C;CR01;St Ørsted ;2024-11-05T21:28:00;-138.0;52.0;  2024-11-05T21:28:01.000Z ; 12.7000 ;2
C;CR01;St Ørsted ;2024-11-05T21:28:00;-138.0;52.0;2024-11-05T13:28:02.000-08:00;12.9;1.0
C;CR01;St Ørsted ;2024-11-05T21:28:00;-138.0;52.0;2024-11-05 21:28:03;13.1;1
//<Comment>a comment line in the middle</Comment>
C;CR01;St Ørsted ;2024-11-05T21:28:00;-138.0;52.0;2024-11-05T21:28:04.000Z;NaN;1
C;CR01;St Ørsted ;2024-11-05T21:28:00;-138.0;52.0;n/a;13.3;1
C;CR01;St Ørsted ;2024-11-05T21:28:00;-138.0;52.0;2024-11-05T21:28:05.000Z;13.4;4
C;CR01;St Ørsted ;2024-11-05T21:28:00;-138.0;52.0;2024-11-05T21:28:06.000Z;;1
"""

# Columns in another order than usual, plus one the jobs do not use.
TELEMETRY_CSV = """Speed (kt),Lon (deg),TimeStamp,Lat (deg)
1.2,-138.5,06/09/2024 17:22:10,51.9
0.8,0,6/9/2024 17:27,51.9
1.1,-138.4,6/9/2024 7:05,51.8
0.9,-138.3,junk,51.7
"""


def _write(text: str, name: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


def test_reference_export_reads_and_filters(spark):
    raw = read_reference_export(spark, _write(REFERENCE_EXPORT, "ref.txt")).withColumns(
        {"sample_id": F.monotonically_increasing_id(), "session_id": F.lit(1).cast("long")}
    )
    assert raw.count() == 8
    got = sorted(
        (r.datetime_utc, r.temp_c, r.qv) for r in accepted_samples(raw).collect()
    )
    assert got == [
        (datetime(2024, 11, 5, 21, 28, 0), 12.5, 1),
        (datetime(2024, 11, 5, 21, 28, 1), 12.7, 2),
        (datetime(2024, 11, 5, 21, 28, 2), 12.9, 1),
        (datetime(2024, 11, 5, 21, 28, 3), 13.1, 1),
    ]
    station = raw.select("station").first()[0]
    assert station.strip() == "St Ørsted"


def test_telemetry_csv_binds_columns_by_name(spark):
    raw = read_telemetry_csv(spark, _write(TELEMETRY_CSV, "fixes.csv"), platform_id=7)
    raw = raw.withColumns(
        {
            "message_id": F.monotonically_increasing_id(),
            "received_utc": F.current_timestamp(),
            "speed_kt": F.lit(0.0),
        }
    )
    got = sorted(
        (r.datetime_utc, r.latitude_deg, r.longitude_deg, r.platform_id)
        for r in clean_fixes(raw).collect()
    )
    assert got == [
        (datetime(2024, 9, 6, 7, 5), 51.8, -138.4, 7),
        (datetime(2024, 9, 6, 17, 22, 10), 51.9, -138.5, 7),
    ]


def test_telemetry_csv_files_with_different_columns(spark):
    first = _write(TELEMETRY_CSV, "a.csv")
    other = "TimeStamp,Lat (deg),Lon (deg)\n7/9/2024 8:00,50.5,-130.25\n"  # made up for the test
    got = read_telemetry_csv(spark, [first, _write(other, "b.csv")])
    assert got.count() == 5
    assert ("7/9/2024 8:00", 50.5, -130.25) in [tuple(r) for r in got.collect()]


def _workbook(rows: list[str]) -> bytes:
    """A minimal workbook with a ``Data`` sheet; the samples are made up for the test."""
    import io
    import zipfile

    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    workbook = (
        f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
        '<sheet name="Details" sheetId="1" r:id="rId1"/>'
        '<sheet name="Data" sheetId="2" r:id="rId2"/></sheets></workbook>'
    )
    rels = (
        f'<Relationships xmlns="{pkg}">'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/>'
        "</Relationships>"
    )
    strings = (
        f'<sst xmlns="{main}"><si><t>#</t></si><si><t>Date-Time (UTC+07:00)</t></si>'
        "<si><t>Temp (°C)</t></si><si><t>09/06/2024 17:24:00</t></si></sst>"
    )
    sheet = f'<worksheet xmlns="{main}"><sheetData>' + "".join(rows) + "</sheetData></worksheet>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as book:
        book.writestr("xl/workbook.xml", workbook)
        book.writestr("xl/_rels/workbook.xml.rels", rels)
        book.writestr("xl/sharedStrings.xml", strings)
        book.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData/></worksheet>')
        book.writestr("xl/worksheets/sheet2.xml", sheet)
    return buffer.getvalue()


def test_logger_workbooks_decode_in_tasks(spark):
    from thermocline.sources.workbooks import read_logger_workbooks

    # 45541.7236111111 is 2024-09-06 17:22:00 as a spreadsheet serial day.
    rows = [
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>',
        '<row r="2"><c r="A2"><v>1</v></c><c r="B2"><v>45541.72361111111</v></c><c r="C2"><v>21.7477</v></c></row>',
        '<row r="3"><c r="A3"><v>2</v></c><c r="B3"><v>45541.72430555556</v></c><c r="C3"/></row>',
        '<row r="4"><c r="A4"><v>3</v></c><c r="B4" t="s"><v>3</v></c><c r="C4"><v>20.5</v></c></row>',
    ]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("a.xlsx", "b.xlsx"):
        with open(os.path.join(folder, name), "wb") as handle:
            handle.write(_workbook(rows))
    got = read_logger_workbooks(spark, folder).collect()
    assert len(got) == 6
    a = sorted((r.row_no, r.local_time, r.temp_c) for r in got if r.path.endswith("a.xlsx"))
    assert a == [
        (1, datetime(2024, 9, 6, 17, 22), 21.7477),
        (2, datetime(2024, 9, 6, 17, 23), None),
        (3, datetime(2024, 9, 6, 17, 24), 20.5),
    ]
