"""``python -m tablegate.llm PLAN DATASET OUTPUT`` writes the result of a corpus plan to a new Parquet directory."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tablegate.llm.plans import PLANS
from tablegate.sessions import create_job_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tablegate.llm", description="Run a corpus operator on a dataset folder."
    )
    parser.add_argument("plan", choices=PLANS)
    parser.add_argument(
        "dataset",
        help="folder with documents.parquet, labels.parquet and embeddings.parquet",
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = create_job_session(f"tablegate {args.plan}")
    PLANS[args.plan](spark, args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
