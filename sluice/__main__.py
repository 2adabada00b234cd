"""Run one named query over a data folder and write its result as parquet.

    python -m sluice QUERY DATA_FOLDER OUTPUT_FOLDER [--master local[8]]

QUERY is a function name of ``sluice.plans.catalog`` (for example
``validate_and_route`` or ``latest_facility_state``).
"""

from __future__ import annotations

import argparse

from sluice.plans import catalog
from sluice.session import build_session


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="sluice", description=__doc__.splitlines()[0])
    p.add_argument("query")
    p.add_argument("data_folder")
    p.add_argument("output_folder")
    p.add_argument("--master", default=None)
    a = p.parse_args(argv)
    fn = getattr(catalog, a.query, None)
    if fn is None or a.query.startswith("_") or not callable(fn):
        p.error(f"unknown query {a.query!r}")
    spark = build_session(a.master)
    fn(spark, a.data_folder).write.parquet(a.output_folder)
    spark.stop()


if __name__ == "__main__":
    main()
