"""Build a CLI from plain functions, using their parameters as arguments and their docstrings as help text."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

Command = Callable[..., DataFrame | None]

_ARGPARSE_OPTIONS_BY_TYPE = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    list[str]: {"nargs": "+"},
    list[int]: {"nargs": "+", "type": int},
}


class Program:
    """A command-line application with a registry of subcommands."""

    def __init__(self, name: str, description: str):
        self._name, self._description = name, description
        self.commands: dict[str, Command] = {}

    def command(self, func: Command) -> Command:
        """Register a function as a subcommand. Its first parameter must be the SparkSession."""
        self.commands[func.__name__.replace("_", "-")] = func
        return func

    def build_parser(self) -> argparse.ArgumentParser:
        """Build an argument parser with one subparser per command. Keyword-only parameters become options."""
        parser = argparse.ArgumentParser(prog=self._name, description=self._description)
        subparsers = parser.add_subparsers(
            dest="command", required=True, metavar="command"
        )
        for name, func in self.commands.items():
            subparser = subparsers.add_parser(
                name, help=func.__doc__, description=func.__doc__
            )
            for param in list(inspect.signature(func).parameters.values())[1:]:
                options = _ARGPARSE_OPTIONS_BY_TYPE[param.annotation]
                if param.kind is param.KEYWORD_ONLY:
                    subparser.add_argument(
                        f"--{param.name.replace('_', '-')}",
                        default=param.default,
                        **options,
                    )
                else:
                    subparser.add_argument(param.name, **options)
        return parser

    def main(self, argv: Sequence[str] | None = None) -> None:
        """Run a command in the environment-configured SparkSession and show the first rows of its result, if any."""
        options = vars(self.build_parser().parse_args(argv))
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("citeloom").setLevel(logging.INFO)
        result_df = self.commands[options.pop("command")](
            SparkSession.builder.getOrCreate(), **options
        )
        if result_df is not None:
            result_df.show()
