"""Versioned output store with atomic overwrites of tables, reports and models.

Each write goes to a new directory, `<root>/<name>/<version>-<token>/`, and is committed only once
its `_COMMIT.json` exists. Readers use the highest committed version, so overwrites are atomic, an
interrupted write leaves the previous version readable, and a job may read the table it is
overwriting. Versions from earlier runs are never deleted; expire them with a storage lifecycle policy.

For external readers, the text file `<root>/<name>/_CURRENT` holds the current version's directory name.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Container, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldmill.sources import files

COMMIT_FILE = "_COMMIT.json"
CURRENT_FILE = "_CURRENT"

# Use standard CSV quoting and preserve whitespace so that any string round-trips.
_CSV = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV}
# With a null sentinel that never occurs in reports, an unquoted empty field reads as null and "" as an empty string.
_READ_OPTIONS = {"parquet": {}, "csv": {**_CSV, "multiLine": True, "nullValue": "\0"}}


class Store:
    """Stores named outputs under `root`, which defaults to a new directory in the checkpoint directory.

    Each output supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(
            root or f"{files.get_checkpoint_dir(spark)}/foldmill-{uuid.uuid4().hex}"
        )
        self._folders = files.TempFolderManager(spark)
        self._written: dict[tuple[str, int], str] = {}

    def child(self, name: str) -> Store:
        return Store(self.spark, f"{self.root}/{name}")

    def versions(self, name: str) -> list[int]:
        """Return the committed versions of an output, oldest first."""
        return list(self._committed(name))

    def write_table(
        self, name: str, df: DataFrame, version: int | None = None
    ) -> DataFrame:
        """Publish a Parquet table and return a DataFrame backed by the written files.

        Writing an already committed `version` is a no-op, which makes replays idempotent.
        """
        return self._write_frame(name, df, "parquet", version)

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a CSV report with a header row and return a DataFrame backed by the written files."""
        return self._write_frame(name, df, "csv", None)

    def write_json(
        self, name: str, content: object, version: int | None = None
    ) -> None:
        """Publish a small JSON document, such as a fitted model or a report."""

        def write(version_dir: str) -> dict:
            files.create_text(
                self.spark,
                f"{version_dir}/content.json",
                json.dumps(content, ensure_ascii=False),
            )
            return {"format": "json"}

        self._publish(name, version, write)

    def read_table(self, name: str, versions: Iterable[int] | None = None) -> DataFrame:
        """Read the latest version of a Parquet table or CSV report, or the union of the given versions."""
        if versions is None:
            return self._read_frame([self._folder(name, None)])
        committed = self._committed(name)
        return self._read_frame(
            [committed[version] for version in versions] or [self._folder(name, None)]
        )

    def read_json(self, name: str, version: int | None = None):
        return json.loads(
            files.read_text(self.spark, f"{self._folder(name, version)}/content.json")
        )

    def drop_own_versions(
        self, name: str, below: int, sparing: Container[int] = ()
    ) -> None:
        """Delete versions older than `below` that this instance wrote, except those in `sparing`."""
        for written_name, version in list(self._written):
            if written_name == name and version < below and version not in sparing:
                self._folders.remove(self._written.pop((name, version)))

    def _committed(self, name: str, version: int | None = None) -> dict[int, str]:
        version_glob = "[0-9]*" if version is None else f"{version:08d}"
        commit_paths = files.glob_paths(
            self.spark, f"{self.root}/{name}/{version_glob}-*/{COMMIT_FILE}"
        )
        version_dirs = [commit_path.rpartition("/")[0] for commit_path in commit_paths]
        return {
            int(version_dir.rpartition("/")[2].partition("-")[0]): version_dir
            for version_dir in version_dirs
        }

    def _folder(self, name: str, version: int | None) -> str:
        committed = self._committed(name, version)
        if not committed:
            raise FileNotFoundError(f"nothing is published as {self.root}/{name}")
        return committed[max(committed)]

    def _publish(
        self, name: str, version: int | None, write_fn: Callable[[str], dict]
    ) -> str:
        committed = self._committed(name, version)
        is_overwrite = version is None
        if is_overwrite:
            version = max(committed, default=0) + 1
        elif committed:
            return committed[version]
        version_dir = self._folders.make(
            f"{self.root}/{name}/{version:08d}-{uuid.uuid4().hex[:12]}"
        )
        metadata = write_fn(version_dir)
        files.create_text(
            self.spark, f"{version_dir}/{COMMIT_FILE}", json.dumps(metadata)
        )
        if is_overwrite:
            files.write_text(
                self.spark,
                f"{self.root}/{name}/{CURRENT_FILE}",
                version_dir.rpartition("/")[2],
            )
        self._written[name, version] = version_dir
        return version_dir

    def _write_frame(
        self, name: str, df: DataFrame, file_format: str, version: int | None
    ) -> DataFrame:
        def write(version_dir: str) -> dict:
            df.write.save(version_dir, file_format, **_WRITE_OPTIONS[file_format])
            return {"format": file_format, "schema": df.schema.jsonValue()}

        return self._read_frame([self._publish(name, version, write)])

    def _read_frame(self, version_dirs: list[str]) -> DataFrame:
        metadata = json.loads(
            files.read_text(self.spark, f"{version_dirs[-1]}/{COMMIT_FILE}")
        )
        schema = StructType.fromJson(metadata["schema"])
        return self.spark.read.load(
            version_dirs,
            metadata["format"],
            schema,
            **_READ_OPTIONS[metadata["format"]],
        )
