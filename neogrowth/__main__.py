"""The jobs on the command line: ``python -m neogrowth normalise|refresh|annotate --help``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from neogrowth.plans.jobs import run_annotate_stage, run_normalise_stage
from neogrowth.plans.refresh import refresh_stage_tables
from neogrowth.session import RECOMMENDED_CONF
from neogrowth.sources.curves import curve_catalogue, read_curve_csv_folder
from neogrowth.sources.inputs import raw_file_inputs


def arguments(words: list[str] | None = None) -> argparse.Namespace:
    """The parsed command line."""
    parser = argparse.ArgumentParser(prog="neogrowth", description="Growth follow-up of preterm infants.")
    jobs = parser.add_subparsers(dest="job", required=True)
    for name, text in (("normalise", "write the stage-1 tables from raw exports"), ("refresh", "merge a later export into the stage-1 tables")):
        job = jobs.add_parser(name, help=text)
        job.add_argument("--patients", required=True, help="JSON arrays of patient documents: a file or folder")
        job.add_argument("--codes", required=True, help="JSON arrays of code documents: a file or folder")
        job.add_argument("--workbooks", required=True, help="folder of .xlsx feeding workbooks")
        job.add_argument("--tables", required=True, help="folder of the stage-1 tables")
    job = jobs.add_parser("annotate", help="write flags, weekly bands and audits from the stage-1 tables")
    job.add_argument("--tables", required=True, help="folder of the stage-1 tables")
    job.add_argument("--curves", required=True, help="folder of the growth-curve CSV files")
    job.add_argument("--out", required=True, help="folder for the results")
    return parser.parse_args(words)


def main(words: list[str] | None = None) -> dict[str, str]:
    """Run one job; prints and returns where each table was written."""
    given = arguments(words)
    spark = SparkSession.builder.appName(f"neogrowth {given.job}").config(map=RECOMMENDED_CONF).getOrCreate()
    if given.job == "annotate":
        catalogue = curve_catalogue(*read_curve_csv_folder(spark, given.curves))
        paths = run_annotate_stage(spark, given.tables, catalogue, given.out)
    else:
        job = run_normalise_stage if given.job == "normalise" else refresh_stage_tables
        paths = job(spark, raw_file_inputs(spark, given.patients, given.codes, given.workbooks), given.tables)
    for name, path in paths.items():
        print(f"{name}\t{path}")
    return paths


if __name__ == "__main__":
    main()
