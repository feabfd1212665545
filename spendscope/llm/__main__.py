"""The command line: ``python -m spendscope.llm COMMAND --source-dir DIR --save-to DIR``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from spendscope.errors import SpendscopeError
from spendscope.llm import queries
from spendscope.session import build_session

COMMANDS = (
    queries.line_dedup,
    queries.exact_dedup,
    queries.simhash_groups,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.source_mix,
    queries.bpe_round_trip,
    queries.chat_transcripts,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "spendscope.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for job in COMMANDS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description, description=description
        )
        subparser.add_argument(
            "--source-dir", required=True, help="folder of the source tables"
        )
        subparser.add_argument(
            "--save-to", required=True, help="new folder for the Parquet result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session(f"spendscope {args.job.__name__}")
    try:
        args.job(spark, args.source_dir).write.parquet(args.save_to)
    except SpendscopeError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


if __name__ == "__main__":
    main()
