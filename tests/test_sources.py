"""Readers and writers: workbooks, curve files and staged tables, checked by exact round trips."""

import os
import zipfile


from builders import code, make_inputs, patient, visit
from neogrowth.sources.curves import curve_catalogue, read_curve_csv_folder
from neogrowth.sources.staging import read_stage_tables, write_stage_tables
from neogrowth.sources.workbooks import read_xlsx_folder, typed_sheet

_CT = ('<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
       '<Default Extension="xml" ContentType="application/xml"/></Types>')
_WB = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
       'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
       '<sheets><sheet name="datos" sheetId="1" r:id="rId7"/><sheet name="otra" sheetId="2" r:id="rId8"/></sheets></workbook>')
_RELS = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
         '<Relationship Id="rId8" Target="worksheets/sheet1.xml"/>'
         '<Relationship Id="rId7" Target="worksheets/sheet2.xml"/></Relationships>')


def _sheet_xml(rows):
    out = ['<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>']
    for r, cells in rows:
        out.append(f'<row r="{r}">')
        for ref, kind, value in cells:
            if kind == "s":
                out.append(f'<c r="{ref}" t="s"><v>{value}</v></c>')
            elif kind == "inline":
                out.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
            else:
                out.append(f'<c r="{ref}"><v>{value}</v></c>')
        out.append("</row>")
    out.append("</sheetData></worksheet>")
    return "".join(out)


def _write_xlsx(path, shared, rows):
    strings = "".join(f"<si><t>{s}</t></si>" for s in shared)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", _CT)
        z.writestr("xl/workbook.xml", _WB)
        z.writestr("xl/_rels/workbook.xml.rels", _RELS)
        z.writestr("xl/sharedStrings.xml",
                   f'<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">{strings}</sst>')
        z.writestr("xl/worksheets/sheet2.xml", _sheet_xml(rows))       # the first sheet of the workbook
        z.writestr("xl/worksheets/sheet1.xml", _sheet_xml([(1, [("A1", "inline", "ignored")])]))


def test_xlsx_folder_reads_first_sheet_by_header(spark, scratch):
    # Header in a different order from the table, shared and inline strings, a gap and the null sentinel.
    shared = ["Iden_Sede", "Iden_Codigo", "edaddestete", "LME6m", "#NULL!"]
    rows = [
        (1, [("A1", "s", 0), ("B1", "s", 1), ("C1", "s", 2), ("E1", "s", 3)]),
        (2, [("A2", "n", "5"), ("B2", "n", "1337"), ("C2", "n", "38.5"), ("E2", "s", 4)]),
        (4, [("A4", "inline", " 6 "), ("B4", "n", "12.0"), ("E4", "n", "1")]),
    ]
    _write_xlsx(os.path.join(scratch, "libro.xlsx"), shared, rows)
    cells = read_xlsx_folder(spark, scratch)
    got = sorted(tuple(r) for r in typed_sheet(cells).select(
        "workbook", "sheet_row", "Iden_Codigo", "Iden_Sede", "edaddestete", "LME6m", "LME3m").collect())
    assert got == [("libro.xlsx", 2, 1337, 5, 38.5, None, None), ("libro.xlsx", 4, 12, 6, None, 1.0, None)]


def test_curve_csv_folder_binds_by_name(spark, scratch):
    for std in ("fenton", "who"):
        os.makedirs(os.path.join(scratch, f"curvas_desviaciones_{std}"), exist_ok=True)
    os.makedirs(os.path.join(scratch, "curvas_percentiles_fenton"), exist_ok=True)
    cols = ["des_3Neg", "des_2Neg", "des_1Neg", "des_0", "des_1", "des_2", "des_3"]
    for m in ("pc", "talla", "peso"):
        for s in ("ninos", "ninas"):
            # Columns in reverse order, with a leading index column.
            with open(os.path.join(scratch, f"curvas_desviaciones_fenton/z_scores_{m}_{s}_fenton.csv"), "w") as f:
                f.write("," + ",".join(reversed(cols)) + ",days\n")
                f.write("0," + ",".join(str(7 - i) for i in range(7)) + ",200\n")
            with open(os.path.join(scratch, f"curvas_desviaciones_who/z_scores_{m}_{s}_who.csv"), "w") as f:
                f.write(",days,des_2Neg,des_1Neg,des_0,des_1,des_2\n0,300,2,3,4,5,6\n")
            with open(os.path.join(scratch, f"curvas_percentiles_fenton/percentiles_{m}_{s}_fenton.csv"), "w") as f:
                f.write(",days,3,10,50,90,97\n0,200,1,2,3,4,5\n")
    z, p = read_curve_csv_folder(spark, scratch)
    cat = curve_catalogue(z, p)
    assert cat.count() == 12  # six Fenton rows (with p10) and six WHO rows
    fenton = cat.filter("standard = 'fenton' AND sex = 1 AND measure = 'peso'").collect()[0]
    assert [fenton[c] for c in cols] == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0] and fenton.p10 == 2.0
    who = cat.filter("standard = 'who' AND sex = 2 AND measure = 'pc'").collect()[0]
    assert who.des_3Neg is None and who.des_2Neg == 2.0 and who.p10 is None


def test_stage_tables_round_trip_and_overwrite(spark, scratch):
    docs = [patient("a", weight=float("nan"), visits=[visit(1, 1_609_600_000_000, 40.123456789, 1500.5, 30.1)]),
            patient("b", visits=None)]
    inputs = make_inputs(spark, docs, [code("a", 1, 1), code("b", 2, 1)])
    from neogrowth.plans.normalise import build_measurements
    m = build_measurements(inputs.patient_docs)
    write_stage_tables({"measurements": m}, scratch)
    write_stage_tables({"measurements": m}, scratch)   # a rerun replaces, never appends
    back = read_stage_tables(spark, scratch, ["measurements"])["measurements"]
    assert back.schema == m.schema
    norm = lambda rows: sorted(tuple("NaN" if isinstance(x, float) and x != x else x for x in r) for r in rows)
    assert norm(back.collect()) == norm(m.collect())


def test_a_rerun_leaves_earlier_tables_readable_and_an_unfinished_one_does_not_count(spark, scratch):
    write_stage_tables({"numbers": spark.range(3)}, scratch)
    first = read_stage_tables(spark, scratch, ["numbers"])["numbers"]
    write_stage_tables({"numbers": spark.range(5)}, scratch)
    os.makedirs(os.path.join(scratch, "numbers", "run=99990101T000000000000-stopped"))
    assert (first.count(), read_stage_tables(spark, scratch, ["numbers"])["numbers"].count()) == (3, 5)
