"""The command line: link two CSV inputs, which is the default, or run a ready-made query on a folder of tables."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from placeknit.jobs.csv_linkage import CsvInput, link_csv_files
from placeknit.operators.cleaning import DEFAULT_DECIMALS
from placeknit.operators.lineage import removing_scratch_tables
from placeknit.operators.matching import MatchSettings
from placeknit.plans import catalog
from placeknit.roles import LocationColumns
from placeknit.session import build_session
from placeknit.sources.stored import overwrite_table

# Maps each column role, as named in the CLI flags, to its default column name in a customer master file.
_MASTER_DEFAULTS = {
    "zip": "POSTAL_CODE",
    "name": "CUSTOMER_DESC",
    "address": "STREET_ADDRESS",
    "lat": "LATITUDE_COORDINATE",
    "long": "LONGITUDE_COORDINATE",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if one is needed and none is given."""
    parser = _parser()
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv and argv[0].startswith("--") and argv[0] != "--help":
        argv.insert(0, "link")
    options = parser.parse_args(argv, argparse.Namespace(spark=spark))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("placeknit").setLevel(logging.INFO)
    try:
        with removing_scratch_tables():
            options.command(options)
    except (ValueError, FileExistsError) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="placeknit", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    _add_link_arguments(
        subparsers.add_parser(
            "link", help="link a CSV of locations to a CSV of known customers"
        )
    )

    run_parser = subparsers.add_parser(
        "run", help="run a ready-made query and store its result as Parquet"
    )
    run_parser.add_argument(
        "query",
        choices=list(catalog()),
        metavar="QUERY",
        help="one of those shown by 'list'",
    )
    run_parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    run_parser.add_argument(
        "--output",
        required=True,
        help="the folder for the result and the query's own tables",
    )
    run_parser.set_defaults(command=_run_query)

    subparsers.add_parser("list", help="show the ready-made queries").set_defaults(
        command=_list_queries
    )
    return parser


def _add_link_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_link)
    parser.add_argument(
        "--master",
        "--input_customers",
        required=True,
        help="CSV file or folder of known customers",
    )
    parser.add_argument(
        "--incoming",
        "--input_unmatched",
        required=True,
        help="CSV file or folder of locations to link",
    )
    parser.add_argument(
        "--output",
        "--matched_results",
        required=True,
        help="folder of the result, which is replaced",
    )
    parser.add_argument(
        "--keep_all", action="store_true", help="write unmatched rows too"
    )
    parser.add_argument(
        "--keep_raw",
        action="store_true",
        help="write the incoming values as read, and not cleaned",
    )
    parser.add_argument(
        "--prefix", default="", help="put before the names of the match columns"
    )
    parser.add_argument(
        "--master_row_col",
        help="add a column of this name with the winner's key or place in the master",
    )

    master = parser.add_argument_group(
        "columns of the master; pass '' for a role that it lacks"
    )
    incoming = parser.add_argument_group("columns of the incoming file")
    for role, defaults in _MASTER_DEFAULTS.items():
        master.add_argument(
            f"--{role}_col1", default=defaults, help="default: %(default)s"
        )
        incoming.add_argument(f"--{role}_col2", required=role in ("zip", "name"))
    master.add_argument("--id_col1", default="CUSTOMER_ID", help="default: %(default)s")
    master.add_argument(
        "--key_col1",
        help="unique whole numbers of which the lowest wins ties; default: file order",
    )
    incoming.add_argument(
        "--key_col2",
        help="unique whole numbers; default: rows are numbered in a new column row_id",
    )

    tiers = parser.add_argument_group("tiers")
    defaults = MatchSettings()
    tiers.add_argument(
        "--lat_long_tolerance",
        type=float,
        default=DEFAULT_DECIMALS,
        help="decimals of a geo cell",
    )
    tiers.add_argument(
        "--geo_threshold",
        type=float,
        default=defaults.geo_threshold,
        help="default: %(default)s",
    )
    tiers.add_argument(
        "--address_threshold",
        type=float,
        default=defaults.address_threshold,
        help="default: %(default)s",
    )
    tiers.add_argument(
        "--name_threshold",
        type=float,
        help="also match by name alone within a ZIP, from here on",
    )
    tiers.add_argument(
        "--cross_zip",
        action="store_true",
        help="also match on name and address across all ZIPs",
    )
    tiers.add_argument(
        "--zip_order",
        action="store_true",
        help="give the first-hit links of a ZIP-by-ZIP matcher",
    )

    ignored = parser.add_argument_group(
        "accepted so that existing scripts keep running, but without effect"
    )
    ignored.add_argument("--threshold", help="each tier has its own")
    ignored.add_argument("--output_path", help="the result goes to --output")
    ignored.add_argument(
        "--single_line", action="store_true", help="files are always split among tasks"
    )


def _link(options: argparse.Namespace) -> None:
    args = vars(options)

    def build_csv_input(
        path: str, side: int, default_key_col: str, customer_id_col: str | None = None
    ) -> CsvInput:
        key_col = args[f"key_col{side}"]
        role_cols = (args[f"{role}_col{side}"] or None for role in _MASTER_DEFAULTS)
        return CsvInput(
            path,
            LocationColumns(*role_cols, key_col or default_key_col, customer_id_col),
            bool(key_col),
        )

    inputs = build_csv_input(
        options.master, 1, "_file_order", options.id_col1
    ), build_csv_input(options.incoming, 2, "row_id")
    settings = MatchSettings(
        options.geo_threshold,
        options.address_threshold,
        options.name_threshold,
        options.cross_zip,
        options.zip_order,
    )
    link_csv_files(
        options.spark or build_session(),
        *inputs,
        options.output,
        lat_long_tolerance=options.lat_long_tolerance,
        keep_all=options.keep_all,
        keep_raw=options.keep_raw,
        settings=settings,
        prefix=options.prefix,
        master_row=options.master_row_col,
    )


def _run_query(options: argparse.Namespace) -> None:
    query = catalog()[options.query]
    output_kwargs = (
        {"output": options.output}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    result = query(options.spark or build_session(), options.data, **output_kwargs)
    overwrite_table(result, f"{options.output}/result").show(5)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in catalog().items():
        print(f"{name:32}{inspect.getdoc(query)}")
