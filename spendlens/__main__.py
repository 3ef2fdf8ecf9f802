"""Run one job and store its result as Parquet.

    python -m spendlens JOB TABLES_ROOT OUTPUT [--as-of ISO] [--tz ZONE] [--project-id ID] ...
    spark-submit --py-files spendlens.zip spendlens/__main__.py JOB TABLES_ROOT OUTPUT ...

``JOB`` is a function name in ``spendlens.jobs`` (e.g. ``spend_snapshot``);
``TABLES_ROOT`` holds ``{table}.parquet`` inputs. Every parameter of the job is
an option (``python -m spendlens JOB --help`` lists them); others are rejected.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import date, datetime

from pyspark.sql import SparkSession

from spendlens import jobs
from spendlens.functions.timeparts import as_utc

#: How the text of an option is read, by the annotation of the parameter.
READERS = {
    "datetime": lambda text: as_utc(datetime.fromisoformat(text)),
    "date": date.fromisoformat,
    "int": int,
    "float": float,
    "str": str,
    "str | None": str,
}


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> str:
    parser = argparse.ArgumentParser(prog="spendlens", description="Run a spendlens job and store its result.")
    chosen = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in job_names():
        job = getattr(jobs, name)
        options = chosen.add_parser(name, description=inspect.getdoc(job), argument_default=argparse.SUPPRESS)
        options.add_argument("tables_root")
        options.add_argument("output")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            options.add_argument(f"--{parameter.name.replace('_', '-')}", type=READERS[parameter.annotation], help=f"default: {parameter.default}")
    params = vars(parser.parse_args(argv))
    job, root, output = (params.pop(name) for name in ("job", "tables_root", "output"))
    spark = spark or SparkSession.builder.appName(f"spendlens-{job}").getOrCreate()
    getattr(jobs, job)(spark, root, **params).write.mode("overwrite").parquet(output)
    return output


if __name__ == "__main__":
    main()
