"""Write the report of one corpus operator on a folder of tables."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tocsin.llm import jobs

REPORTS = (
    jobs.exact_dedup,
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.contamination,
    jobs.personal_data,
    jobs.secrets,
    jobs.licenses,
    jobs.languages,
    jobs.page_texts,
    jobs.token_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report named in ``argv``, which defaults to the command-line arguments."""
    reports = {report.__name__: report for report in REPORTS}
    parser = ArgumentParser("tocsin.llm", description=__doc__)
    parser.add_argument(
        "report", choices=reports, metavar="report", help="one of %(choices)s"
    )
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", help="new folder for the report; else some rows are shown"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tocsin-{args.report}").getOrCreate()
    result = reports[args.report](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
