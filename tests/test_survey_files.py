"""Reading survey files as people export them, checking them in and publishing them."""

from __future__ import annotations

import io
import json
import re
import zipfile
from datetime import datetime

import pytest

from thermocline.plans import surveys
from thermocline.session import scratch_folder
from thermocline.sources.survey_files import SurveyRows, read_survey_folder

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINK = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
FILES = "survey_id long, kind string, file_id long, path string, content binary"


def workbook(rows, sheet="Data"):
    """A small workbook whose times are text."""

    def cell(ref, value):
        if value is None:
            return ""
        if isinstance(value, str):
            return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
        return f'<c r="{ref}"><v>{value}</v></c>'

    lines = [("#", "Date-Time", "Temp"), *rows]
    body = "".join(
        f'<row r="{n}">{"".join(cell(f"{c}{n}", v) for c, v in zip("ABC", line))}</row>' for n, line in enumerate(lines, 1)
    )
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{LINK}"><sheets><sheet name="{sheet}" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="a" Target="worksheets/one.xml"/></Relationships>',
        "xl/worksheets/one.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>',
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        for name, text in parts.items():
            book.writestr(name, text)
    return out.getvalue()


LOGGER = [(k, f"2024-05-01 0{k // 60}:{k % 60:02}:00", 20.0 if k < 8 else 12.0) for k in range(1, 100)]
TELEMETRY = (
    'Note,"Lat (deg)",TimeStamp,"Lon (deg)"\r\n'
    '"drifting, ""slowly""",-33.5,01/05/2024 06:00:00,18.25\r\n'
    ',,,\r\n'
    'x,0,01/05/2024 07:00:00,18.5\r\n'
    ' "a,b" ,-33.7,01/05/2024 20:00:00,18.75\r\n'
)
REFERENCE = "// made for this test\na;b;c;d;e;f;Time;T;QV\n;;;;;;2024-05-01T01:00:00Z;12.5;1\n;;;;;;;;\n;;;;;;2024-05-01T01:01:00Z;12.5;4\n"


@pytest.fixture(scope="module")
def files(spark):
    rows = [
        (1, "deployment", 11, workbook([*LOGGER, (None, None, None), (200, "2024-05-01 03:00:00", None)])),
        (1, "deployment", 10, b"broken off"),
        (1, "deployment", 9, workbook(LOGGER, sheet="Other")),
        (1, "telemetry", 12, TELEMETRY.encode()),
        (1, "telemetry", 13, b"TimeStamp,Lat (deg)\n01/05/2024 06:00:00,5\n"),
        (1, "reference", 14, REFERENCE.encode()),
        (1, "reference", 15, b"// only comments\n"),
        (2, "deployment", 20, workbook(LOGGER[:20])),
        (3, "deployment", 30, b""),
    ]
    return spark.createDataFrame([(s, k, f, f"/x/{f}", c) for s, k, f, c in rows], FILES)


def test_quoted_cells_keep_their_columns(files):
    found = sorted((r.lat_deg, r.lon_deg, r.timestamp_text) for r in SurveyRows(files).telemetry.collect())
    assert found == [
        (-33.7, 18.75, "01/05/2024 20:00:00"),
        (-33.5, 18.25, "01/05/2024 06:00:00"),
        (0.0, 18.5, "01/05/2024 07:00:00"),
    ]


def test_intake_report_lists_damaged_files_of_every_kind(files):
    described = surveys.undescribed_surveys(files.limit(1))
    got = {(r.survey_id, r.kind): tuple(r)[2:] for r in surveys.intake_report(described, files).collect()}
    assert len(got) == 12

    def at(hour, minute=0):
        return datetime(2024, 5, 1, hour, minute)

    assert got[1, "deployment"] == (3, [9, 10], 100, 99, at(7, 1), at(8, 39))
    assert got[1, "telemetry"] == (2, [13], 3, 2, at(6), at(20))
    assert got[1, "reference"] == (2, [15], 2, 1, at(1), at(1))
    assert got[1, "calibration"] == (0, [], 0, 0, None, None)
    assert got[3, "deployment"] == (1, [30], 0, 0, None, None)


def test_folder_is_published_and_read_back(spark, files, tmp_path):
    for file in files.collect():
        place = tmp_path / f"survey_id={file.survey_id}" / f"kind={file.kind}"
        place.mkdir(parents=True, exist_ok=True)
        (place / f"{file.file_id}-export.bin").write_bytes(file.content)
    read = read_survey_folder(spark, str(tmp_path))
    assert sorted((r.file_id, bytes(r.content)) for r in read.collect()) == sorted(
        (r.file_id, bytes(r.content)) for r in files.collect() if r.content
    )
    out = scratch_folder(spark, "test-published")
    for _ in range(2):  # publishing again replaces the files
        surveys.publish_surveys(surveys.undescribed_surveys(read), read, out)
    records = {}
    for r in surveys.read_published(spark, out).orderBy("survey_id", "file_kind", "record_no").collect():
        records.setdefault((r.survey_id, r.file_kind), []).append(r.record)
    assert set(records) == {(1, "data"), (1, "map"), (1, "metadata"), (2, "data"), (2, "metadata")}
    lines = records[1, "data"]
    assert len(lines) == 99 and lines[0].startswith("2024-05-01T07:01:00Z,,,20.0,,pre_water,1")
    features = [json.loads(f) for f in records[1, "map"]]
    assert len(features) == sum(re.search(r"Z,-33", line) is not None for line in lines) > 80
    assert features[0]["properties"]["temp_c_calibrated"] is None
    assert json.loads(records[2, "metadata"][0])["deployment"]["n_records"] == 20
    # A survey without positions has a map without features.
    text = "".join(r.value for r in spark.read.text(f"{out}/map/deployment_id=2").collect())
    assert json.loads(text) == {"type": "FeatureCollection", "features": []}
