"""Run one corpus job over a source folder and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tillhouse.llm.jobs import JOBS
from tillhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``, which defaults to the command-line arguments."""
    parser = ArgumentParser(prog="tillhouse.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--source",
        required=True,
        help="the folder that holds documents, labels and embeddings",
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
