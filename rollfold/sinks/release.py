"""Several targets published together, so that readers never see one of them new beside another that is old.

A release is written to a folder of its own. Publishing it appends one row to the manifest, which names the version of
every target; a release that failed before that stays invisible, and earlier ones stay readable.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollfold.session import read_if_written

_MANIFEST = "release_id long, targets map<string,string>, published_at timestamp_ntz"


class Release:
    """Targets written but not yet visible."""

    def __init__(self, store: "ReleaseStore"):
        self.store, self.paths = store, {}
        self.folder = f"{store.root}/versions/{uuid.uuid4().hex[:12]}"

    def write(self, name: str, rows: DataFrame, partition: str = "data_date") -> None:
        path = f"{self.folder}/{name}"
        rows.hint("rebalance", partition).write.partitionBy(partition).parquet(path)
        self.paths[name] = path

    def publish(self) -> int:
        """Switch readers to all targets of this release in one step; returns its number.

        It must hold every target of the release before it. One release is published at a time.
        """
        store = self.store
        number, targets = store.current() or (0, {})
        if missing := sorted(targets.keys() - self.paths.keys()):
            raise ValueError(f"the release lacks {', '.join(missing)}")
        row = [(number + 1, self.paths, dt.datetime.now().replace(microsecond=0))]
        store.spark.createDataFrame(row, _MANIFEST).coalesce(1).write.mode("append").parquet(f"{store.root}/manifest")
        return number + 1


class ReleaseStore:
    """Releases below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def begin(self) -> Release:
        return Release(self)

    def published(self) -> DataFrame:
        """The manifest: release_id, targets (name to folder) and published_at."""
        schema = self.spark.createDataFrame([], _MANIFEST)
        found = read_if_written(self.spark, f"{self.root}/manifest", schema.schema)
        return schema if found is None else found

    def current(self) -> tuple[int, dict[str, str]] | None:
        """Number and targets of the release that readers see."""
        row = self.published().orderBy(F.desc("release_id")).select("release_id", "targets").first()
        return tuple(row) if row else None

    def read(self, release_id: int | None = None) -> dict[str, DataFrame]:
        """All targets of one release, the current one unless an earlier one is named."""
        if release_id is None:
            found = self.current()
        else:
            found = self.published().where(F.col("release_id") == release_id).select("release_id", "targets").first()
        if not found:
            raise ValueError("no such release")
        return {name: self.spark.read.parquet(path) for name, path in found[1].items()}
