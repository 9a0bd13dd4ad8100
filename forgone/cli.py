"""Command-line interface: ``python -m forgone NAME DATA_DIR [options]``.

Every public function with the signature ``(spark, data_dir, ...)`` in the ``plans``, ``jobs`` and
``streaming`` packages is exposed as a command, with its remaining parameters as options.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from forgone import jobs, plans, streaming
from forgone.session import build_session

Commands = dict[str, Callable[..., DataFrame]]


class _Pairs(argparse.Action):
    """Parse ``KEY=VALUE`` arguments into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in pair for pair in values):
            parser.error(f"{option_string} takes pairs of the form KEY=VALUE")
        setattr(namespace, self.dest, dict(pair.rsplit("=", 1) for pair in values))


_ARGPARSE_OPTIONS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    bool: {"action": "store_true"},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
    Mapping[str, str] | None: {"nargs": "+", "action": _Pairs, "metavar": "KEY=VALUE"},
}


def get_commands() -> Commands:
    """Return all ledger queries and jobs, keyed by name."""
    return discover_commands(
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, jobs, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    )


def discover_commands(modules: Iterable[ModuleType]) -> Commands:
    """Return public ``(spark, data_dir, ...)`` functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_parser(available: Commands) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forgone", description="Run one query or job."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="NAME")
    for name, function in available.items():
        docstring = inspect.getdoc(function)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--local-cores", type=int, help="run on this machine, on N cores"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.add_argument(
            "--save-to", help="a new folder for the whole result, as Parquet"
        )
        for parameter in list(inspect.signature(function).parameters.values())[2:]:
            if parameter.annotation in _ARGPARSE_OPTIONS_BY_TYPE:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    required=parameter.name == "out_dir",
                    help=None if parameter.default is None else "default: %(default)s",
                    **_ARGPARSE_OPTIONS_BY_TYPE[parameter.annotation],
                )
    return parser


def main(argv: Sequence[str] | None = None, available: Commands | None = None) -> None:
    """Run one query or job and print the first rows of its result, sorted by all columns."""
    available = available or get_commands()
    options = vars(_build_parser(available).parse_args(argv))
    name, cores, n_rows, save_to = map(
        options.pop, ("command", "local_cores", "show", "save_to")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forgone").setLevel(logging.INFO)
    spark = build_session(cores)
    result = available[name](spark, **options)
    if save_to:
        result.write.parquet(save_to)
        result = spark.read.parquet(save_to)
    result.orderBy(result.columns).show(n_rows, truncate=60)
