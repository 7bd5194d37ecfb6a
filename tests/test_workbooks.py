"""Business extract workbooks, read back with zipfile and ElementTree: layout, cell types,
row order within each workbook and shard sizes."""

from __future__ import annotations

import io
import os
import re
import zipfile
import xml.etree.ElementTree as ET

import pytest

from vetline.plans.exports import business_extract, export_business_workbooks
from vetline.sinks.workbooks import column_letter, workbook_bytes
from vetline.spec import DEFAULT_SPEC, record_schema

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_UNESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _read_sheet(payload: bytes):
    """(sheet name, rows of cells by column, column width, styles part); numbers as float."""
    with zipfile.ZipFile(io.BytesIO(payload)) as z:
        workbook = ET.fromstring(z.read("xl/workbook.xml"))
        sheet = ET.fromstring(z.read("xl/worksheets/sheet1.xml"))
        styles = z.read("xl/styles.xml").decode()
    name = workbook.find("m:sheets/m:sheet", NS).get("name")
    rows = []
    for row in sheet.findall("m:sheetData/m:row", NS):
        cells = {}
        for c in row.findall("m:c", NS):
            col = re.match(r"[A-Z]+", c.get("r")).group()
            if c.get("t") == "inlineStr":
                text = c.find("m:is/m:t", NS).text or ""
                text = _UNESCAPE.sub(lambda m: chr(int(m.group(1), 16)), text)
                cells[col] = ("s", text, c.get("s"))
            else:
                cells[col] = ("n", float(c.find("m:v", NS).text), c.get("s"))
        rows.append(cells)
    width = sheet.find("m:cols/m:col", NS).get("width")
    return name, rows, width, styles


def test_column_letters():
    assert [column_letter(i) for i in (0, 15, 25, 26, 27, 701, 702)] == [
        "A", "P", "Z", "AA", "AB", "ZZ", "AAA"]


def test_workbook_cells_keep_text_literal_and_amounts_numeric():
    # Made-up cell values: a formula-looking text, markup, a control character and an
    # escape-looking sequence must all come back as the same literal text.
    header = ["Name", "Amount"]
    rows = [("=SUM(A1:A2)", "1500"), ("<b>&amp;</b>", "n/a"), ("tab\there\x01", None),
            ("_x0041_", "-2.5"), (None, "1e3"), ("  padded  ", "+7")]
    name, got, width, styles = _read_sheet(workbook_bytes(header, rows, [False, True]))
    assert name == "Contract Extract"
    assert width == "16"
    assert "FF1F4E79" in styles and "<b/>" in styles and 'wrapText="1"' in styles
    assert [got[0][c][1] for c in "AB"] == header
    assert all(got[0][c][2] == "1" for c in "AB")
    body = got[1:]
    assert body[0]["A"] == ("s", "=SUM(A1:A2)", None)
    assert body[0]["B"] == ("n", 1500.0, None)
    assert body[1]["A"][1] == "<b>&amp;</b>"
    assert body[1]["B"] == ("s", "n/a", None)
    assert body[2]["A"][1] == "tab\there\x01"
    assert "B" not in body[2]
    assert body[3]["A"][1] == "_x0041_"
    assert body[3]["B"] == ("n", -2.5, None)
    assert "A" not in body[4]
    assert body[4]["B"] == ("n", 1000.0, None)
    assert body[5]["A"][1] == "  padded  "
    assert body[5]["B"] == ("n", 7.0, None)


def _made_up_records(spark):
    schema = record_schema()
    names = [f.name for f in schema["fields"].dataType.fields]
    data = []
    for i in range(37):
        values = {n: f"{n}-{i}" for n in names}
        values.update(coverage_limit=str(1000 * i), deductible="n/a" if i % 5 == 0 else "250",
                      copay=None if i % 4 == 0 else "20")
        row = {f.name: None for f in schema.fields}
        row.update(file_name=f"extracted/json/d/r/C{(i * 7919) % 37:03d}.json",
                   run_id=None if i == 3 else f"run/{i % 2}", source_format="pdf",
                   extraction_status="success", missing_fields=["copay", None] if i % 4 == 0
                   else [], fields=values)
        data.append(row)
    return spark.createDataFrame(data, schema)


def test_business_extract_workbooks_round_trip(spark, scratch_dir):
    records = _made_up_records(spark)
    dest = os.path.join(scratch_dir, "workbooks")
    manifest = export_business_workbooks(records, dest, max_rows=5).collect()
    extract = {r["file_name"]: r for r in business_extract(records).collect()}
    labels = [f.label for f in DEFAULT_SPEC.fields]
    amounts = {DEFAULT_SPEC.labels[a] for a in DEFAULT_SPEC.amounts}

    assert sum(m.rows for m in manifest) == records.count()
    per_run = {}
    for m in manifest:
        per_run.setdefault(m.run_id, []).append(m)
    assert set(per_run) == {"run/0", "run/1", None}
    # Every workbook but a run's last one is full.
    assert {run: [m.rows for m in sorted(per_run[run], key=lambda m: m.shard)] for run in per_run} == {
        "run/0": [5, 5, 5, 4], "run/1": [5, 5, 5, 2], None: [1]}
    assert len({m.path for m in manifest}) == len(manifest)

    seen = []
    for m in manifest:
        with open(m.path, "rb") as fh:
            _, rows, _, _ = _read_sheet(fh.read())
        header, body = rows[0], rows[1:]
        assert [header[column_letter(i)][1] for i in range(len(labels))] == labels
        assert len(body) == m.rows
        run_col = column_letter(labels.index(DEFAULT_SPEC.labels["run_id"]))
        contract_col = column_letter(labels.index(DEFAULT_SPEC.labels["contract_id"]))
        files = []
        for cells in body:
            got_run = cells.get(run_col, (None, None))[1]
            assert got_run == m.run_id
            # The contract id cell identifies the record this row came from.
            i = int(cells[contract_col][1].split("-")[1])
            match = [r for r in extract.values() if r[labels[0]] == f"contract_id-{i}"]
            assert len(match) == 1
            want = match[0]
            files.append(want["file_name"])
            for j, label in enumerate(labels):
                cell = cells.get(column_letter(j))
                value = want[label]
                if value is None:
                    assert cell is None
                elif label in amounts and value != "n/a":
                    assert cell[0] == "n" and cell[1] == float(value)
                else:
                    assert cell[0] == "s" and cell[1] == value
        assert files == sorted(files)
        seen += files
    assert sorted(seen) == sorted(extract)


def test_business_extract_joins_missing_fields(spark):
    rows = business_extract(_made_up_records(spark)).collect()
    label = DEFAULT_SPEC.labels["missing_fields"]
    assert {r[label] for r in rows} == {"copay", ""}
    with pytest.raises(ValueError):
        export_business_workbooks(_made_up_records(spark), "/unused", max_rows=0)
