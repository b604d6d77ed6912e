"""Write-audit-publish: readers only see complete builds that have passed their audit."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txnlake.sources.filesystem import Folder
from txnlake.sources.table import Table

_PUBLISHED_MARKER = "_PUBLISHED"


class VersionedBuilds:
    """Stores each build in a new numbered folder and publishes it with a marker file.

    Nothing is overwritten, so a failed or interrupted build cannot corrupt the live one, and
    readers keep their snapshot while the next is published. Rejected builds remain for inspection.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = Folder(spark, path)

    def live(self) -> Folder:
        """Return the latest published build's folder, or a nonexistent folder if there is none."""
        markers = self._root.glob(f"build-*/{_PUBLISHED_MARKER}")
        return self._root.child(markers[-1].split("/")[0] if markers else "none")

    def upcoming(self) -> Folder:
        """Return the folder for the next build."""
        versions = [
            int(name.removeprefix("build-")) for name in self._root.glob("build-*")
        ]
        return self._root.child(f"build-{max(versions, default=0) + 1:010d}")

    @staticmethod
    def make_live(build: Folder) -> None:
        """Atomically publish a completed build to all subsequent readers."""
        build.mark(_PUBLISHED_MARKER)


class PublishedTable:
    """A table that is updated only by publishing a complete build."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self._builds = VersionedBuilds(spark, path)
        self._schema = schema

    def read(self) -> DataFrame:
        """Read the latest published build, or return an empty DataFrame if there is none."""
        return self._table(self._builds.live()).read()

    def publish(self, df: DataFrame, audit: Callable[[DataFrame], bool]) -> bool:
        """Write a new build and publish it if the written data passes ``audit``."""
        build = self._table(self._builds.upcoming()).overwrite(df)
        audit_passed = audit(build.read())
        if audit_passed:
            self._builds.make_live(build.root)
        return audit_passed

    def _table(self, build: Folder) -> Table:
        return Table(build.spark, build.path, self._schema)
