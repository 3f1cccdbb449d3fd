"""Staged commits that replace part of a directory without risking data loss.

New files are written once, in their final layout, to the hidden `_staged` directory and renamed
into place only when complete. Replaced files are not deleted: they are archived under the hidden
`_replaced`, in one timestamped directory per commit, until storage retention removes them.
"""

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrameWriter, SparkSession

from farelake import files


@dataclass(frozen=True)
class DirectoryCommitter:
    """Commits staged changes to a directory. Assumes a single writer at a time.

    `on_switched` is called with the commit plan once the files are in place. Recovery may call it
    again, so it should be idempotent.
    """

    spark: SparkSession
    root: str
    on_switched: Callable[[dict], None] | None = None

    def publish(
        self,
        writer: DataFrameWriter,
        old_paths: Collection[str],
        new_paths: Collection[str] | None = None,
        **metadata,
    ) -> None:
        """Stage Parquet output, then commit `new_paths`, replacing those paths and `old_paths`.

        Paths are relative to the root. `new_paths` defaults to every file and directory written.
        The commit plan records both lists and any `metadata`.
        """
        started_at = f"{datetime.now(UTC):%Y%m%dT%H%M%S}"
        staging = files.ManagedDirectory(self.spark, f"{self.root}/_staged", started_at)
        try:
            writer.parquet(f"{staging.path}/new")
        except BaseException:
            staging.remove()
            raise
        if new_paths is None:
            new_paths = files.list_visible_names(self.spark, f"{staging.path}/new")
        plan = {
            "arriving": sorted(new_paths),
            "leaving": sorted({*old_paths, *new_paths}),
            **metadata,
        }
        files.write_text(self.spark, f"{staging.path}/plan.json", json.dumps(plan))
        files.write_text(self.spark, f"{staging.path}/complete")
        self._switch(staging.path, plan)
        if files.exists(self.spark, f"{staging.path}/old"):
            self._retire(staging.path)
        else:
            staging.remove()

    def recover(self) -> None:
        """Finish any commit that was interrupted after staging completed."""
        for name in files.list_visible_names(self.spark, f"{self.root}/_staged"):
            staging_dir = f"{self.root}/_staged/{name}"
            if files.exists(self.spark, f"{staging_dir}/complete"):
                self._switch(
                    staging_dir,
                    json.loads(files.read_text(self.spark, f"{staging_dir}/plan.json")),
                )
                self._retire(staging_dir)

    def _switch(self, staging_dir: str, plan: dict) -> None:
        if not files.exists(self.spark, f"{staging_dir}/vacated"):
            files.move_all(self.spark, self.root, f"{staging_dir}/old", plan["leaving"])
            files.write_text(self.spark, f"{staging_dir}/vacated")
        files.move_all(self.spark, f"{staging_dir}/new", self.root, plan["arriving"])
        if self.on_switched:
            self.on_switched(plan)

    def _retire(self, staging_dir: str) -> None:
        staging_root, _, name = staging_dir.rpartition("/")
        files.move_all(self.spark, staging_root, f"{self.root}/_replaced", [name])
