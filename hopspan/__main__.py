"""Write the histogram of shortest-path lengths of a graph held in Hadoop SequenceFiles."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from hopspan.functions.sampling import DEFAULT_SEED
from hopspan.jobs.histogram import run_hop_distribution
from hopspan.schemas import MAX_DEPTH, require_denom, require_integer
from hopspan.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hopspan", description=__doc__)
    parser.add_argument(
        "input", help="a SequenceFile of (tail, head) records, or a folder of them"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    parser.add_argument(
        "denom", type=int, help="each vertex is a source with chance 1/denom"
    )
    parser.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="selects the sample"
    )
    parser.add_argument(
        "--max-depth", type=int, default=MAX_DEPTH, help="the last hop counted"
    )
    args = parser.parse_args(argv)
    try:
        require_denom(args.denom)
        require_integer("max-depth", args.max_depth, 0)
    except ValueError as error:
        parser.error(str(error))

    try:
        run_hop_distribution(
            build_session(),
            args.input,
            args.output,
            args.denom,
            args.seed,
            args.max_depth,
        )
    except (FileExistsError, FileNotFoundError) as error:
        parser.error(str(error))


if __name__ == "__main__":
    main()
