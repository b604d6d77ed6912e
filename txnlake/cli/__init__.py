"""Command-line interface with one subcommand per job. Exits with 1 if a quality gate fails."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from txnlake.cli.arguments import build_parser
from txnlake.cli.commands import list_queries, run_query
from txnlake.cli.values import parse_query_parameters
from txnlake.jobs.gates import QualityGateError
from txnlake.queries.catalog import QUERIES
from txnlake.session import build_session

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    parser = build_parser(__doc__)
    args = parser.parse_args(argv)
    if args.job is list_queries:
        list_queries()
        return 0
    if getattr(args, "last", None) and args.last < args.first:
        parser.error("the last hour lies before the first")
    if args.job is run_query:
        try:
            args.parameters = parse_query_parameters(QUERIES[args.name], args.set)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("txnlake").setLevel(logging.INFO)
    try:
        args.job(SparkSession.getActiveSession() or build_session(), args)
    except QualityGateError as gate_error:
        log.error("failed with %d problem(s)", len(gate_error.problems))
        return 1
    return 0
