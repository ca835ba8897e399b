"""Command-line interface with one subcommand per job."""

from collections.abc import Sequence

from undertone.cli.parser import build_parser
from undertone.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print its report, if any.

    The report is collected to the driver; its size is bounded by the CLI options.
    """
    args = build_parser().parse_args(argv)
    report_df = args.job(build_session(), args)
    if report_df is not None:
        print(report_df.toArrow().to_pandas().to_string(index=False))
