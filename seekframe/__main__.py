"""Command-line interface: ``python -m seekframe list`` and ``python -m seekframe run JOB DATA_DIR``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from seekframe.jobs.registry import all_jobs


def main(argv: Sequence[str] | None = None) -> None:
    """List the available jobs, or run one on the cluster specified in the Spark configuration."""
    jobs = all_jobs()
    parser = argparse.ArgumentParser(
        prog="seekframe", description="Search and maintain a store of passages."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name each job and its purpose")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument("data_dir", help="folder of the input tables")
    run_parser.add_argument(
        "--database", help="folder for the job's tables; name it again to resume"
    )
    run_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(f"{name}: {job.purpose}" for name, job in jobs.items()))
        return
    job = jobs[args.job]
    if args.database and not job.stores:
        parser.error(f"{args.job} stores nothing and takes no --database")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("seekframe").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"seekframe {args.job}").getOrCreate()
    result = job.run(
        spark, args.data_dir, **({"database_dir": args.database} if job.stores else {})
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
