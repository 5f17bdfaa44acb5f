"""The root folder for all job output."""

import re

from pyspark.sql import SparkSession

from musterbook.sources.marks import MarkerStore
from musterbook.sources.schema import landing_table_name
from musterbook.sources.snapshots import BackupFolder
from musterbook.sources.tables import Table
from musterbook.storage import Location


class Workspace:
    """Tables, backups, exports and completion markers under one root on shared storage.

    It can also hold input: CSV uploads in ``inbox`` and streaming source files in ``arrivals``.
    If ``catalog`` is set, each table written is also registered by name in the Spark catalog.
    """

    def __init__(self, spark: SparkSession, root: str, catalog: bool = False):
        self.spark = spark
        self.root = Location(spark, root)
        self.marks = MarkerStore(self.root / "marks")
        # These markers are keyed by upload date rather than run date.
        self.upload_marks = MarkerStore(self.root / "upload_marks")
        self.backups = BackupFolder(self.root / "backups")
        self.inbox = self.root / "inbox"
        self.arrivals = self.root / "arrivals"
        self._tables = self.root / "tables"
        self._exports = self.root / "exports"
        self._catalog = catalog

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the cluster's shared folder, deleted on application exit."""
        return cls(spark, str(Location.temporary(spark)))

    def table(self, name: str, view: bool = True) -> Table:
        """The table called ``schema.table``, whether or not it exists yet.

        Without ``view`` it is never published as a view, which leaves its catalog name free.
        """
        if not re.fullmatch(r"\w+\.\w+", name):
            raise ValueError(f"a table is named schema.table, not {name!r}")
        return Table(
            name, self._tables / name.replace(".", "/"), self._catalog and view
        )

    def landing(self, object_name: str) -> Table:
        return self.table(landing_table_name(object_name))

    def export_folder(self, name: str) -> Location:
        if not re.fullmatch(r"\w[\w.-]*", name):
            raise ValueError(f"an export has a plain name, not {name!r}")
        return self._exports / name

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders. Jobs retain them for any active readers."""
        folders = [*self.backups.location.leftovers(), *self._exports.leftovers()]
        for schema_folder in self._tables.children("*"):
            for name in schema_folder.names("*"):
                folders += self.table(f"{schema_folder.name}.{name}").unused_folders()
        return list(map(str, folders))
