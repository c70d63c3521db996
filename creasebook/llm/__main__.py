"""Run a predefined corpus job and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from creasebook.llm import queries
from creasebook.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.url_verdicts,
        queries.licence_report,
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.near_duplicate_groups,
        queries.passage_dedup,
        queries.suffix_dedup,
        queries.benchmark_leaks,
        queries.source_mix,
        queries.token_export,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="creasebook.llm", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, metavar="N", help="run on N local cores"
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "data_dir", help="folder with one <table>.parquet per input table"
    )
    parser.add_argument("result", help="new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(args.local_cores), args.data_dir).write.parquet(
        args.result
    )


if __name__ == "__main__":
    main()
