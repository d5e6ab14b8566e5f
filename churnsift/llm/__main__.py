"""Run a corpus job over a data folder, and show or store its result."""

import argparse
import inspect
from collections.abc import Sequence

from churnsift.llm import jobs
from churnsift.session import build_session, tune_shuffle_partitions

JOBS = (
    jobs.url_verdicts,
    jobs.warc_round_trip,
    jobs.license_scan,
    jobs.toxicity_scores,
    jobs.text_near_duplicates,
    jobs.embedding_near_duplicates,
    jobs.repeated_strings,
    jobs.benchmark_contamination,
    jobs.pack_sequences,
    jobs.bit_packed_tokens,
)
OPTIONS = {
    "target": "new folder for the files of the job",
    "tokenizer": "a tokenizer.json",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m churnsift.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="folder of <table>.parquet inputs"
        )
        subparser.add_argument(
            "--output", help="new Parquet folder for the whole result"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        for name, help_text in OPTIONS.items():
            if name in inspect.signature(job).parameters:
                subparser.add_argument(f"--{name}", help=help_text)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    tune_shuffle_partitions(spark, args.data)
    options = {name: value for name, value in vars(args).items() if name in OPTIONS}
    result = args.job(spark, args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
