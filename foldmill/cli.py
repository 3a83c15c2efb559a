"""The command line: run or resume a study, deploy its best model, and classify new rows."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foldmill.learners.base import Learner
from foldmill.learners.catalog import STANDARD_LEARNERS
from foldmill.learners.selection import Grid
from foldmill.operators.folds import Folding
from foldmill.operators.sampling import Mask
from foldmill.plans.comparison import untuned
from foldmill.plans.deployment import Deployment, deploy_best
from foldmill.plans.ingestion import ingest_inferred
from foldmill.plans.preprocessing import WORKING_COLUMNS, Layout
from foldmill.plans.study import Study
from foldmill.session import get_session
from foldmill.sources.store import Store
from foldmill.sources.workbooks import read_workbook_files

MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("foldmill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_session()
    args.command(args, Store(spark, args.output))


def _build_parser() -> argparse.ArgumentParser:
    source_parser = argparse.ArgumentParser(add_help=False)
    source_parser.add_argument(
        "input", help="an XLSX file or a folder of them; with --keys, a Parquet table"
    )
    source_parser.add_argument(
        "--keys",
        type=_column,
        nargs="+",
        help="the columns that identify a row of the Parquet table",
    )

    labelled_parser = argparse.ArgumentParser(add_help=False, parents=[source_parser])
    labelled_parser.add_argument(
        "--target",
        type=_column,
        default="Class",
        help="the class column (default: Class)",
    )
    labelled_parser.add_argument(
        "--ignore",
        type=_column,
        nargs="+",
        default=[],
        help="columns that are not features",
    )

    learner_names = [learner.name for learner in STANDARD_LEARNERS]
    search_parser = argparse.ArgumentParser(add_help=False)
    search_parser.add_argument(
        "--classifiers",
        nargs="+",
        choices=learner_names,
        default=learner_names,
        metavar="NAME",
        help=", ".join(learner_names),
    )
    search_parser.add_argument(
        "--grids",
        type=json.loads,
        default={},
        help="JSON with a grid for any of the classifiers",
    )
    search_parser.add_argument(
        "--untuned",
        action="store_true",
        help="use default parameters where --grids has no grid",
    )
    search_parser.add_argument("--folds", type=int, default=Folding.outer)
    search_parser.add_argument("--inner-folds", type=int, default=Folding.inner)
    search_parser.add_argument(
        "--seed",
        type=int,
        default=Folding.seed,
        help="the seed that shuffles the folds",
    )

    parser = argparse.ArgumentParser(prog="foldmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    parents_by_command = {
        _study: [labelled_parser, search_parser],
        _resume: [search_parser],
        _deploy: [labelled_parser, search_parser],
        _classify: [source_parser],
    }
    command_parsers = {}
    for command, parents in parents_by_command.items():
        command_parsers[command] = subparsers.add_parser(
            command.__name__.lstrip("_"), parents=parents, help=command.__doc__
        )
        command_parsers[command].add_argument(
            "output", help="the folder for tables, reports and models"
        )
        command_parsers[command].set_defaults(command=command)
    command_parsers[_study].add_argument(
        "--blank",
        nargs=3,
        action="append",
        default=[],
        metavar=("COLUMNS", "FRACTION", "SEED"),
        help="first blank these comma-separated columns in that share of the rows; may be repeated",
    )
    command_parsers[_classify].add_argument(
        "--model", required=True, help="the output folder of a deployment"
    )
    return parser


def _column(name: str) -> str:
    """Append an underscore to an input column name if it collides with a reserved working column."""
    return f"{name}_" if name.lower() in WORKING_COLUMNS else name


def _rows(args: argparse.Namespace, store: Store) -> tuple[DataFrame, list[str]]:
    if args.keys:
        df = store.spark.read.parquet(args.input)
        keys = args.keys
    else:
        sheets = ingest_inferred(read_workbook_files(store.spark, args.input), store)
        df = sheets.with_booleans_as_text()
        keys = sheets.keys
    return df.toDF(*map(_column, df.columns)), keys


def _build_search_options(
    args: argparse.Namespace,
) -> dict[str, Sequence[Learner] | dict[str, Grid] | Folding]:
    learners = [
        learner for learner in STANDARD_LEARNERS if learner.name in args.classifiers
    ]
    grids = (untuned(learners) if args.untuned else {}) | args.grids
    return {
        "learners": learners,
        "grids": grids,
        "folding": Folding(args.folds, args.inner_folds, args.seed),
    }


def _study(args: argparse.Namespace, store: Store) -> None:
    """Preprocess a labelled table, project it and compare the classifiers on it."""
    masks = [
        Mask(
            f"_mask_{idx}",
            tuple(map(_column, columns.split(","))),
            float(fraction),
            int(seed),
        )
        for idx, (columns, fraction, seed) in enumerate(args.blank)
    ]
    df, keys = _rows(args, store)
    study = Study(store, masks, **_build_search_options(args))
    study.run(df, Layout.infer(df, keys, args.target, args.ignore)).show(
        MAX_DISPLAY_ROWS
    )


def _resume(args: argparse.Namespace, store: Store) -> None:
    """Finish a study that stopped during its comparison."""
    Study(store, **_build_search_options(args)).resume().show(MAX_DISPLAY_ROWS)


def _deploy(args: argparse.Namespace, store: Store) -> None:
    """Pick the best classifier and representation, refit it on all rows and save it."""
    df, keys = _rows(args, store)
    print(
        json.dumps(
            deploy_best(
                df,
                Layout.infer(df, keys, args.target, args.ignore),
                store,
                **_build_search_options(args),
            )
        )
    )


def _classify(args: argparse.Namespace, store: Store) -> None:
    """Publish a saved model's predictions for new rows."""
    model = Deployment.load(Store(store.spark, args.model))
    df, _ = _rows(args, store)
    store.write_table("predictions", model.transform(df))
