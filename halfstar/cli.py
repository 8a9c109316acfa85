"""The command line: list the jobs, run one on a data folder, or work from two text files."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from halfstar.jobs import JOBS
from halfstar.plans.report import write_report
from halfstar.plans.study import run_study
from halfstar.session import build_session
from halfstar.streaming.feeds import ingest_rating_files

COMMANDS = {
    "study": run_study,
    "report": write_report,
    "ingest": ingest_rating_files,
    **JOBS,
}


def main(
    argv: Sequence[str] | None = None,
    commands: Mapping[str, Callable] = COMMANDS,
    about: str = "Analyse and predict ratings.",
) -> None:
    """Run the command that `argv` names, then show or save its result."""
    arguments = vars(_build_parser(commands, about).parse_args(argv))
    command, save_to, n_rows = (
        arguments.pop(name) for name in ("command", "save_to", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    function = commands[command]
    result = function(build_session(), **_bind_arguments(function, arguments))
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(n_rows, truncate=60)


def _build_parser(
    functions: Mapping[str, Callable], about: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="halfstar", description=about)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in functions.items():
        text = inspect.getdoc(function)
        summary = text.partition("\n")[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=text)
        _add_parameters(command, _get_parameter_defaults(function))
        command.add_argument(
            "--save-to", help="write the result to this new Parquet folder"
        )
        command.add_argument(
            "--show", type=int, default=30, help="rows to print otherwise"
        )
    return parser


def _get_parameter_defaults(function: Callable) -> dict[str, object]:
    """The default of each parameter after the session."""
    _, *parameters = inspect.signature(function).parameters.values()
    return {parameter.name: parameter.default for parameter in parameters}


def _add_parameters(
    command: argparse.ArgumentParser, defaults: dict[str, object]
) -> None:
    """Offer required parameters as arguments, and the others and their fields as options."""
    for name, default in defaults.items():
        option = f"--{name.replace('_', '-')}"
        if default is inspect.Parameter.empty:
            command.add_argument(name)
        elif hasattr(default, "_fields"):
            _add_parameters(command, default._asdict())
        elif isinstance(default, tuple):
            text = f"default: {len(default)} values from {default[0]} to {default[-1]}"
            kind = type(default[0])
            command.add_argument(
                option, type=kind, nargs="+", default=default, help=text
            )
        else:
            kind = str if default is None else type(default)
            command.add_argument(
                option, type=kind, default=default, help="default: %(default)s"
            )


def _bind_arguments(
    function: Callable, arguments: dict[str, object]
) -> dict[str, object]:
    """A value for each parameter, with the fields of a named tuple put together again."""
    return {
        name: (
            default._make(map(arguments.get, default._fields))
            if hasattr(default, "_fields")
            else arguments[name]
        )
        for name, default in _get_parameter_defaults(function).items()
    }
