"""Readers and writers: document exports, feeding sheets, growth curves and staged tables."""

from neogrowth.sources.curves import curve_catalogue, read_curve_csv_folder
from neogrowth.sources.documents import read_code_docs, read_patient_docs
from neogrowth.sources.inputs import Inputs, load_inputs
from neogrowth.sources.staging import read_stage_tables, write_stage_tables
from neogrowth.sources.workbooks import read_xlsx_folder, typed_sheet

__all__ = [
    "curve_catalogue",
    "read_curve_csv_folder",
    "read_code_docs",
    "read_patient_docs",
    "Inputs",
    "load_inputs",
    "read_stage_tables",
    "write_stage_tables",
    "read_xlsx_folder",
    "typed_sheet",
]
