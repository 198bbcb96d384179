"""Shared CLI helpers: common options, Spark session setup and scratch table cleanup."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from shelfspark.operators.columns import MissingColumnError
from shelfspark.session import build_session
from shelfspark.sources.storage import scratch_scope


def add_common_options(parser: argparse.ArgumentParser) -> None:
    """Add the ``--input``, ``--output`` and ``--conf`` options."""
    parser.add_argument("--input", required=True, help="path to read")
    parser.add_argument("--output", required=True, help="folder to write in")
    parser.add_argument(
        "--conf",
        type=_parse_conf_entry,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )


@contextmanager
def command_session(args: argparse.Namespace) -> Iterator[SparkSession]:
    """Yield a Spark session with progress logging, and clean up scratch tables on exit.

    An invalid path or missing column exits with a one-line error message.
    """
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfspark").setLevel(logging.INFO)
    spark = build_session(settings=dict(args.conf))
    try:
        with scratch_scope(spark):
            yield spark
    except (FileNotFoundError, FileExistsError, MissingColumnError) as error:
        raise SystemExit(f"shelfspark: error: {error}") from error


def _parse_conf_entry(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
