"""Command-line interface. Run `python -m tickloom COMMAND --help` for each job's options."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from tickloom.cli import batch, streams
from tickloom.session import build_session


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tickloom", description="Currency-rate jobs on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in (*streams.COMMANDS, *batch.COMMANDS):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    settings = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    settings.run(build_session(f"tickloom {settings.command}"), settings)
