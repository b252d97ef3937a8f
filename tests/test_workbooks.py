"""Workbook reshaping on a small hand-made sheet, copy detection, rejects and the decoder."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from wardflow.sources import workbooks

# A made-up two-date sheet in the landed layout: date row 13, header row 14, a
# national total row, two trusts, a trust with no measures and one with no name.
SHEET = {
    13: {5: ("date", "2024-11-25"), 7: ("date", "2024-11-26")},
    14: {1: "Region", 3: "Code", 4: "Name", 5: "Open", 6: "Occupied", 7: "Open", 8: " Occupied\n"},
    15: {4: "ENGLAND", 5: "300", 6: "265", 7: "300", 8: "95"},
    16: {1: "London", 3: "T1", 4: "Alpha", 5: "100", 6: "85", 7: "100", 8: "95"},
    17: {1: "London", 3: "T2", 4: "Beta", 5: "200", 6: "180", 7: "200", 8: "-"},
    18: {1: "London", 3: "T3", 4: "Gamma"},
    19: {1: "Midlands", 3: "T4", 5: "50", 6: "40", 7: "50", 8: "45"},
}


def cells(spark, files=("landing/sitrep/2024-11-27/wb.xlsx",), sheet="Flu"):
    rows = []
    for f in files:
        for r, cols in SHEET.items():
            for c, v in cols.items():
                kind, text = v if isinstance(v, tuple) else ("number" if v.strip().isdigit() else "text", v)
                rows.append((f, sheet, r, c, kind, text))
        rows.append((f, "Cover", 0, 1, "text", "A made-up cover note"))
    return spark.createDataFrame(rows, workbooks.CELL_SCHEMA)


def test_extract_addresses_values_by_position(spark):
    out = workbooks.sitrep_workbook_extract(cells(spark)).collect()
    assert len(out) == 7
    assert {r.trust_code for r in out} == {"T1", "T2"}
    t1_open = [r.value for r in out if r.trust_code == "T1" and r.metric == "Flu_Open" and r.date == dt.date(2024, 11, 25)]
    assert t1_open == [100.0]
    assert {r.metric for r in out} == {"Flu_Open", "Flu_Occupied"}
    assert {r.snapshot_date for r in out} == {dt.date(2024, 11, 27)}


def test_rejects_hold_the_junk_cell(spark):
    rej = workbooks.sitrep_rejected_values(cells(spark)).collect()
    assert [(r.trust_code, r.text, r.date) for r in rej] == [("T2", "-", dt.date(2024, 11, 26))]


def test_only_named_sheets_are_read(spark):
    assert workbooks.sitrep_workbook_extract(cells(spark, sheet="Norovirus")).count() == 0


def test_copies_are_read_once(spark):
    files = ("landing/sitrep/2024-11-27/wb.xlsx", "landing/sitrep/2024-11-27/wb (1).xlsx")
    dup = {r.file: r for r in workbooks.workbook_duplicates(cells(spark, files)).collect()}
    assert dup[files[0]].kept_file == files[1] and dup[files[0]].is_copy
    assert not dup[files[1]].is_copy and dup[files[1]].copies == 2
    assert workbooks.sitrep_workbook_extract(cells(spark, files)).count() == 7


def test_near_copy_is_not_a_copy(spark):
    base = cells(spark)
    other = cells(spark, ("landing/sitrep/2024-11-27/other.xlsx",)).where("NOT (row_idx = 16 AND col_idx = 5)")
    dup = workbooks.workbook_duplicates(base.unionByName(other)).collect()
    assert all(not r.is_copy and r.copies == 1 for r in dup)


def test_large_cell_tables_are_not_broadcast(spark):
    # Compressed files make repetitive cells look small enough to be sent to every task.
    data = cells(spark, ("landing/sitrep/2024-11-27/wb.xlsx", "landing/sitrep/2024-11-27/wb (1).xlsx"))
    plan = workbooks.measure_cells(data)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [file" in plan and plan.count("BroadcastHashJoin") == 1


def test_reader_hands_on_a_few_cells_at_a_time_and_none_of_a_sheet_that_breaks_off():
    rows = "".join(f'<row r="{r}"><c r="A{r}"><v>{r}</v></c><c r="B{r}"><v>1</v></c></row>' for r in range(1, 51))
    read = workbooks.xlsx_reader(cells_at_once=30)
    assert [len(part) for part in read("f.xlsx", _xlsx([], rows))] == [30, 30, 30, 10]
    # Made up for the test: the sheet ends in the middle of a row.
    broken = list(read("f.xlsx", _xlsx([], rows + "<row>")))
    assert [[cell[4] for cell in part] for part in broken] == [["unreadable"]]


def _xlsx(shared: list[str], sheet_xml: str) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets><sheet name="Flu" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet {ns}><numFmts count="2"><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/><numFmt numFmtId="165" formatCode="[Yellow]0"/></numFmts><cellXfs count="4"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>{sst}</sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{sheet_xml}</sheetData></worksheet>')
    return buf.getvalue()


def test_decoder_reads_strings_numbers_and_dates():
    sheet = (
        '<row r="14"><c r="F14" s="1"><v>45621</v></c><c r="H14" s="2"><v>45622</v></c></row>'
        '<row r="15"><c r="B15" t="s"><v>0</v></c><c r="F15" t="inlineStr"><is><t>Open</t></is></c>'
        '<c r="G15"><v></v></c></row>'
        '<row r="17"><c r="D17" t="s"><v>1</v></c><c r="F17"><v>100</v></c><c r="G17"><v>2.5</v></c></row>'
    )
    got = workbooks.xlsx_decoder()("f.xlsx", _xlsx(["Region", "T1"], sheet))
    assert ("f.xlsx", "Flu", 13, 5, "date", "2024-11-25") in got
    assert ("f.xlsx", "Flu", 13, 7, "date", "2024-11-26") in got
    assert ("f.xlsx", "Flu", 14, 1, "text", "Region") in got
    assert ("f.xlsx", "Flu", 14, 5, "text", "Open") in got
    assert ("f.xlsx", "Flu", 16, 5, "number", "100") in got
    assert ("f.xlsx", "Flu", 16, 6, "number", "2.5") in got
    assert len(got) == 7


def test_coloured_numbers_are_not_dates_and_bad_files_do_not_stop_the_rest(spark, tmp_path):
    sheet = '<row r="1"><c r="A1" s="3"><v>12</v></c></row>'
    good = _xlsx([], sheet)
    (tmp_path / "good.xlsx").write_bytes(good)
    (tmp_path / "bad.xlsx").write_bytes(b"made up for the test: not a workbook")
    rows = {r.file: r for r in workbooks.decode_workbooks(spark, str(tmp_path), landing_root=str(tmp_path)).collect()}
    assert rows["bad.xlsx"].cell_type == "unreadable" and rows["bad.xlsx"].sheet is None
    assert (rows["good.xlsx"].cell_type, rows["good.xlsx"].text) == ("number", "12")


def test_a_damaged_sheet_does_not_stop_the_other_sheets():
    buf = io.BytesIO(_xlsx([], '<row r="1"><c r="A1"><v>12</v></c></row>'))
    with zipfile.ZipFile(buf, "a") as z:
        z.writestr("xl/worksheets/sheet2.xml", "<worksheet>made up for the test: cut off")
    whole = zipfile.ZipFile(buf)
    two = io.BytesIO()
    with zipfile.ZipFile(two, "w") as z:
        for name in whole.namelist():
            text = whole.read(name).decode()
            text = text.replace("<sheets>", '<sheets><sheet name="RSV" sheetId="2" r:id="rId2"/>')
            text = text.replace("</Relationships>", '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/></Relationships>')
            z.writestr(name, text)
    got = workbooks.xlsx_decoder()("f.xlsx", two.getvalue())
    assert [row[:5] for row in got] == [("f.xlsx", "RSV", None, None, "unreadable"), ("f.xlsx", "Flu", 0, 0, "number")]
    assert got[0][5].startswith("ParseError")


def test_national_totals_are_held_against_kept_trusts(spark):
    got = {(r.col_idx, r.metric): r for r in workbooks.national_total_reconciliation(cells(spark)).collect()}
    # T4 has no name, so its 50 open beds are missing from the trusts' 300; "-" is no number.
    assert {k: (r.national_total, r.trust_total, r.trusts, r.difference) for k, r in got.items()} == {
        (5, "Flu_Open"): (300.0, 300.0, 2, 0.0), (6, "Flu_Occupied"): (265.0, 265.0, 2, 0.0),
        (7, "Flu_Open"): (300.0, 300.0, 2, 0.0), (8, "Flu_Occupied"): (95.0, 95.0, 1, 0.0)}


def test_revisions_compare_with_the_last_snapshot_that_holds_the_figure(spark):
    # Made-up figures of one trust in four snapshots; the second snapshot lacks "a".
    days = [dt.date(2025, 1, day) for day in (1, 2, 3, 4)]
    rows = [(days[0], "a", 1.0), (days[0], "a", 5.0), (days[2], "a", 5.0), (days[3], "a", 7.0), (days[0], "b", 1.0), (days[1], "b", 2.0),
            (days[2], "b", 1.0), (None, "b", 9.0), (days[3], "c", 1.0)]
    extracted = spark.createDataFrame([(s, dt.date(2024, 12, 1), "T1", m, v) for s, m, v in rows],
                                      "snapshot_date date, date date, trust_code string, metric string, value double")
    got = [(r.metric, r.snapshot_date, r.previous_snapshot, r.previous_value, r.value, r.change)
           for r in workbooks.published_figure_revisions(extracted).orderBy("metric", "snapshot_date").collect()]
    assert got == [("a", days[3], days[2], 5.0, 7.0, 2.0), ("b", days[1], days[0], 1.0, 2.0, 1.0), ("b", days[2], days[1], 2.0, 1.0, -1.0)]
