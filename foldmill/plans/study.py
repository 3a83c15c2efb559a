"""Run an end-to-end classification study: preprocess, project, compare and report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from foldmill.functions.sqltext import quoted
from foldmill.learners.base import Learner
from foldmill.learners.catalog import STANDARD_LEARNERS
from foldmill.learners.selection import Grid
from foldmill.operators.cleaning import MAX_PERCENT_MISSING
from foldmill.operators.folds import Folding
from foldmill.operators.sampling import Mask
from foldmill.plans.comparison import Comparison, run_comparison, build_training_sets
from foldmill.plans.ingestion import ingest
from foldmill.plans.preprocessing import Layout, Preprocessor, preprocess
from foldmill.plans.representations import Representations, build_representations
from foldmill.sources.store import Store
from foldmill.sources.workbooks import SheetLayout, file_keys


@dataclass(frozen=True)
class Study:
    """Configures and runs a study. Every stage writes its tables and reports to `store`."""

    store: Store
    masks: Sequence[Mask] = ()
    max_percent_missing: float | None = MAX_PERCENT_MISSING
    learners: Sequence[Learner] = STANDARD_LEARNERS
    grids: Mapping[str, Grid] | None = None
    folding: Folding = Folding()

    def run_on_workbooks(
        self, files_df: DataFrame, sheet_layout: SheetLayout, target: str
    ) -> DataFrame:
        """Ingest spreadsheet files, given as key columns and `content`, and run the study on their rows."""
        rows_df = ingest(files_df, sheet_layout, self.store)
        return self.run(
            rows_df, Layout.infer(rows_df, [*file_keys(files_df), "sheet_row"], target)
        )

    def run(self, df: DataFrame, roles: Layout) -> DataFrame:
        """Run the study on `df` and return one row of scores per representation and classifier."""
        self.prepare(df, roles)
        return self.resume()

    def prepare(self, df: DataFrame, roles: Layout) -> None:
        """Write the preprocessed table and its representations. This starts a new comparison."""
        features_df = preprocess(
            df, roles, self.store, self.masks, self.max_percent_missing
        ).table
        build_representations(features_df, roles.keys, self.store)

    def prepare_once(self, df: DataFrame, roles: Layout) -> None:
        """Run `prepare` idempotently. Raise ValueError if an earlier call used different data or settings."""
        settings = repr((roles, *self.masks, self.max_percent_missing))
        signature = {"rows": _fingerprint(df, roles), "settings": settings}
        if not self.store.versions("subject"):
            self.store.write_json(
                "subject",
                signature | {"earlier": self.store.versions("representations")},
            )
        stored_signature = self.store.read_json("subject")
        n_prepared = len(self.store.versions("representations")) - len(
            stored_signature.pop("earlier")
        )
        if stored_signature != signature or n_prepared > 1:
            raise ValueError(
                f"{self.store.root} holds a comparison of other data or settings"
            )
        if not n_prepared:
            self.prepare(df, roles)

    def comparison(self) -> Comparison:
        """Return the comparison for the latest representations, including any saved progress."""
        representations = Representations.load(self.store)
        training_sets = build_training_sets(
            representations.vectors, representations.keys, self.folding
        )
        progress_store = self.store.child(
            f"progress/{self.store.versions('representations')[-1]}"
        )
        return Comparison(training_sets, progress_store, self.learners, self.grids)

    def resume(self) -> DataFrame:
        """Resume the latest comparison, skipping completed folds, and write its reports."""
        return run_comparison(
            self.comparison(), Preprocessor.load(self.store).classes, self.store
        )


def _fingerprint(df: DataFrame, roles: Layout) -> list:
    """Return the row count and a checksum of the study's input columns, independent of row order."""
    hash_args = ", ".join(
        f"{quoted(name)}, isnull({quoted(name)})" for name in roles.columns
    )
    return list(df.selectExpr("count(*)", f"bit_xor(xxhash64({hash_args}))").first())
