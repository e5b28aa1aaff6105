"""Command-line interface: `python -m tallypath <job> ...`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallypath.functions.geometry import MICRO
from tallypath.functions.itineraries import ALPHABET
from tallypath.jobs.graph import shortest_distance_from_file, store_graph
from tallypath.jobs.routes import evolve_from_files
from tallypath.jobs.text import index_folder, merge_archive
from tallypath.operators.graph.distances import shortest_distance
from tallypath.operators.graph.stored import StoredEdges
from tallypath.operators.routes.breeding import DEFAULT_RATE_PCT, DEFAULT_SEED
from tallypath.operators.routes.evolution import DEFAULT_GENERATIONS
from tallypath.runtime.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except (FileExistsError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_index(spark: SparkSession, args: argparse.Namespace) -> None:
    index_folder(spark, args.input, args.output, args.keywords, args.postings_per_line)


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    merge_archive(spark, args.archive, args.output, args.quarantine)


def _run_store(spark: SparkSession, args: argparse.Namespace) -> None:
    store_graph(spark, args.graph, args.output, args.quarantine)


def _run_distance(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.stored:
        result = shortest_distance(
            StoredEdges(spark, args.graph), args.start, args.end
        ).first()
    else:
        result = shortest_distance_from_file(
            spark, args.graph, args.start, args.end, args.quarantine
        ).first()
    if result is None:
        raise ValueError(f"{args.end!r} is no vertex of the graph.")
    print("unreachable" if result.distance is None else result.distance)


def _run_evolve(spark: SparkSession, args: argparse.Namespace) -> None:
    search_params = {
        name: getattr(args, name)
        for name in ("generations", "rate_pct", "seed", "alphabet", "parents")
    }
    for row in evolve_from_files(
        spark, args.tours, args.cities, args.quarantine, **search_params
    ).collect():
        print(f"{row.generation}\t{row.length_micro / MICRO:.6f}\t{row.itinerary}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallypath")
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    index_parser = subparsers.add_parser(
        "index", help="index folders of text files by keyword"
    )
    index_parser.add_argument("input", help="folder of text files")
    index_parser.add_argument("output", help="new folder for the index")
    index_parser.add_argument("keywords", nargs="+")
    index_parser.add_argument(
        "--postings-per-line",
        type=int,
        help="spread very common keywords over several lines",
    )
    index_parser.set_defaults(run=_run_index)

    merge_parser = subparsers.add_parser(
        "merge", help="merge the index files of earlier runs"
    )
    merge_parser.add_argument("archive", help="folder with one subfolder per run")
    merge_parser.add_argument("output", help="new folder for the merged index")
    merge_parser.add_argument(
        "--quarantine", required=True, help="new folder for the bad lines"
    )
    merge_parser.set_defaults(run=_run_merge)

    store_parser = subparsers.add_parser(
        "store", help="parse a graph once into a table for many distance searches"
    )
    store_parser.add_argument("graph", help="adjacency text file or folder")
    store_parser.add_argument("output", help="new folder for the stored graph")
    store_parser.add_argument(
        "--quarantine",
        help="new folder for malformed lines; without it they fail the job",
    )
    store_parser.set_defaults(run=_run_store)

    distance_parser = subparsers.add_parser(
        "distance", help="print the shortest distance between two vertices"
    )
    distance_parser.add_argument("graph", help="adjacency text file or folder")
    distance_parser.add_argument("start")
    distance_parser.add_argument("end")
    distance_parser.add_argument(
        "--quarantine",
        help="new folder for malformed lines; without it they fail the job",
    )
    distance_parser.add_argument(
        "--stored",
        action="store_true",
        help="the graph is a folder that the job store wrote",
    )
    distance_parser.set_defaults(run=_run_distance)

    evolve_parser = subparsers.add_parser(
        "evolve", help="search for a short route and print each improvement"
    )
    evolve_parser.add_argument("tours", help="file or folder of itineraries")
    evolve_parser.add_argument("cities", help="file of 'name x y' lines")
    evolve_parser.add_argument(
        "--quarantine", required=True, help="new folder for the invalid tours"
    )
    evolve_parser.add_argument("--generations", type=int, default=DEFAULT_GENERATIONS)
    evolve_parser.add_argument(
        "--rate-pct",
        type=int,
        default=DEFAULT_RATE_PCT,
        help="a child's chance of mutating",
    )
    evolve_parser.add_argument(
        "--parents",
        type=int,
        help="how many of the shortest tours breed; by default half",
    )
    evolve_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    evolve_parser.add_argument(
        "--alphabet", default=ALPHABET, help="the city names, one character each"
    )
    evolve_parser.set_defaults(run=_run_evolve)
    return parser
