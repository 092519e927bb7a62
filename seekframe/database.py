"""A database of named tables stored under one directory."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from seekframe.errors import AlreadyExistsError, NotFoundError, SchemaError
from seekframe.sources.commit_log import CommitLog
from seekframe.sources.files import Files, allocate_path
from seekframe.table import Table

logger = logging.getLogger(__name__)


class Database:
    """Manages the tables in ``folder``, on any file system accessible through the session's Hadoop configuration.

    A commit log maps names to table directories, so creating, renaming and dropping are atomic and move no data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.files = Files(spark, folder)
        self._catalog = CommitLog(self.files, f"{self.folder}/_catalog")

    def table_names(self) -> list[str]:
        """Return all table names in sorted order."""
        return sorted(self._listing()[1])

    def create_table(
        self,
        name: str,
        schema: StructType,
        exist_ok: bool = False,
        adopt: str | None = None,
        keys: Sequence[str] = (),
    ) -> Table:
        """Create an empty table or, with ``exist_ok``, open an existing table that has the same schema.

        ``adopt`` is a path to existing Parquet data to register in place as the table's first version. If the table
        already exists, only new files at that path are registered; see ``Table.adopt``. ``keys`` lists the merge key
        columns. Files written by the table get Bloom filters on them, which let a small merge skip most row groups.
        """
        version, table_dirs = self._listing()
        if name in table_dirs:
            if not exist_ok:
                raise AlreadyExistsError(f"table {name!r} exists already")
            table = self.open_table(name)
            if table.schema != schema:
                raise SchemaError(
                    f"table {name!r} exists with another schema: {table.schema.simpleString()}"
                )
            if adopt is not None:
                table.adopt(adopt)
            return table
        table = Table(self.spark, allocate_path(self.folder, "table-"), name)
        table.store.create(schema, adopt, keys)
        self._catalog.append(
            version,
            table_dirs | {name: table.store.folder.removeprefix(f"{self.folder}/")},
        )
        return table

    def open_table(self, name: str) -> Table:
        """Open an existing table by name."""
        return Table(
            self.spark,
            f"{self.folder}/{self._folder_of(name, self._listing()[1])}",
            name,
        )

    def rename_table(self, name: str, new_name: str) -> None:
        """Rename a table."""
        version, table_dirs = self._listing()
        if new_name in table_dirs:
            raise AlreadyExistsError(f"table {new_name!r} exists already")
        table_dirs[new_name] = self._folder_of(name, table_dirs)
        del table_dirs[name]
        self._catalog.append(version, table_dirs)

    def drop_table(self, name: str, ignore_missing: bool = False) -> str | None:
        """Drop a table from the catalog.

        Its directory is deleted only if this process created it. Otherwise it is left in place, and
        its path is returned so that the storage owner can delete it.
        """
        version, table_dirs = self._listing()
        if ignore_missing and name not in table_dirs:
            return None
        path = f"{self.folder}/{self._folder_of(name, table_dirs)}"
        del table_dirs[name]
        self._catalog.append(version, table_dirs)
        if self.files.release(path):
            return None
        logger.warning(
            "table %r is dropped; another process created %s, which is left in place",
            name,
            path,
        )
        return path

    def drop_all_tables(self) -> list[str]:
        """Drop every table and return the directories that were not deleted; see ``drop_table``."""
        return [path for path in map(self.drop_table, self.table_names()) if path]

    def _listing(self) -> tuple[int, dict[str, str]]:
        version = self._catalog.latest()
        return version, self._catalog.read(version)

    def _folder_of(self, name: str, table_dirs: dict[str, str]) -> str:
        if name not in table_dirs:
            raise NotFoundError(f"there is no table {name!r} in {self.folder}")
        return table_dirs[name]
