"""Apply one corpus operator to a whole table, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from tickmood.llm.queries import CATALOG
from tickmood.session import get_or_create_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(prog="tickmood.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)
    for name, job in CATALOG.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(job))
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="the corpus folder"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        for option in list(inspect.signature(job).parameters)[2:]:
            subparser.add_argument(f"--{option.replace('_', '-')}")
    options = vars(parser.parse_args(argv))
    job = CATALOG[options.pop("name")]
    output_dir = options.pop("output")
    job(get_or_create_session(), **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
