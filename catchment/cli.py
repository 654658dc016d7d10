"""Command-line interface. Positional job parameters become arguments, and keyword-only parameters become options."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from typing import Literal, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from catchment.folders import raise_if_exists
from catchment.jobs import (
    average,
    convert,
    join,
    kmeans,
    models,
    partition,
    ranking,
    validation,
)
from catchment.queries.catalogue import save_query
from catchment.session import get_job_session
from catchment.sources.sinks import write_delimited

JOBS: dict[str, Callable[..., DataFrame]] = {
    "kmeans": kmeans.fit,
    "kmeans-step": kmeans.one_step,
    "kmeans-step-combined": kmeans.one_step_keeping_empty,
    "kmeans-converge": models.converge,
    "grid-centroids": models.grid_centroids,
    "learn-centroids": models.learn_centroids,
    "cluster-tree": models.cluster_tree,
    "label-points": models.label_points,
    "export-partitions": models.export_partitions,
    "partition": partition.partition_with_saved_rounds,
    "partition-sizes": partition.partition,
    "in-degree": ranking.rank_files,
    "in-degree-table": ranking.rank_table,
    "average": average.average_per_key,
    "join-keyed": join.join_keyed,
    "join-names": join.join_names,
    "join-text": join.join_as_text,
    "join-tables": join.join_tables,
    "adjacency-to-edges": convert.adjacency_to_edges,
    "edges-to-adjacency": convert.edges_to_adjacency,
    "validate": validation.validate_files,
    "query": save_query,
}

_PARAMETER_HELP = {
    "points": "files of x,y lines",
    "centroids": "file of x,y lines with the starting centroids",
    "graph": "files of the graph",
    "readings": "files of key,value lines",
    "employees": "files of name,dno,address lines",
    "departments": "files of name,dno lines",
    "dataset": f"what the files hold: {', '.join(validation.LAYOUTS)}",
    "path": "files to check",
    "name": "a function of catchment.queries, such as pagerank",
    "data_dir": "folder of Parquet tables",
    "quarantine": "folder for the faulty lines",
    "intermediate": "folder for the vertex state of each round",
    "output": "folder for the result",
    "state": "folder for the model of each step; a run continues from the last one there",
    "steps": "number of k-means steps",
    "max_steps": "number of k-means steps after which the run ends in any case",
    "tolerance": "the run ends once no centroid moves farther than this",
    "clusters": "number of clusters",
    "cell_size": "side of a grid cell",
    "line_neighbours": "a longer neighbour list continues on further lines",
    "seeds_per_split": "how many of each split's first vertices become seeds",
    "rounds": "how many hops the labels spread",
    "split": "what counts as one input split",
    "split_bytes": "cut each file or folder into splits of this size, and into two at least",
    "separator": "text between the two names",
    "table": "name of the table",
    "employee_table": "name of the employee table",
    "department_table": "name of the department table",
    "storage": "folder for the tables' files, instead of the warehouse",
    "resume": "continue from the last complete round in the intermediate folder",
    "strict": "fail before any output if a line is rejected",
    "replace": "accept an existing folder; it is renamed and kept",
}


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    help_text = _PARAMETER_HELP[parameter.name]
    if parameter.kind is not parameter.KEYWORD_ONLY:
        subparser.add_argument(parameter.name, help=help_text)
    elif parameter.annotation is bool:
        subparser.add_argument(option, action="store_true", help=help_text)
    else:
        subparser.add_argument(
            option,
            type={int: int, int | None: int, float: float}.get(
                parameter.annotation, str
            ),
            choices=(
                get_args(parameter.annotation)
                if get_origin(parameter.annotation) is Literal
                else None
            ),
            default=parameter.default,
            help=(
                help_text
                if parameter.default is None
                else f"{help_text} (default: {parameter.default!r})"
            ),
        )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="catchment", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for parameter in (
            _get_job_parameters(job) | _get_job_parameters(_write_result)
        ).values():
            _add_parameter(subparser, parameter)
    return parser


def _get_job_parameters(function: Callable) -> dict[str, inspect.Parameter]:
    """Return all parameters except the first, keyed by name."""
    return dict(list(inspect.signature(function).parameters.items())[1:])


def _write_result(result: DataFrame, output: str, *, replace: bool = False) -> None:
    """Write the result of a job that has no ``output`` parameter as tab-separated text, preserving row order."""
    write_delimited(result, output, separator="\t", replace=replace)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = vars(build_parser().parse_args(argv))
    job_name = args["job"]
    output = args["output"]
    replace = args["replace"]
    job_kwargs = {
        parameter: args[parameter] for parameter in _get_job_parameters(JOBS[job_name])
    }
    spark = get_job_session(f"catchment {job_name}")
    try:
        if not replace:
            raise_if_exists(spark, output)
        result = JOBS[job_name](spark, **job_kwargs)
        if "output" not in job_kwargs:
            _write_result(result, output, replace=replace)
    except (FileExistsError, ValueError, AnalysisException) as error:
        print(f"catchment {job_name}: {error}", file=sys.stderr)
        return 1
    return 0
