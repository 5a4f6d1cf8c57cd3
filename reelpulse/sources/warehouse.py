"""A warehouse: stored tables that change together.

All tables live in one folder on shared storage. A change first writes complete
new folders, then one small file that lists every folder in use (a *state*).
Nothing counts before that file appears, and it appears at once, so a crash
leaves all tables as they were and a reader meets each table whole, old or new.
Data files are never changed or removed: a rewritten date gets a new folder,
and queries that started earlier finish on the old one.

Tables are published as catalog views, so SQL sees them under their names. The
catalog holds nothing that the folder doesn't: any later session opens the
warehouse by its folder. One job at a time may change a warehouse.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelpulse.sources.storage import PARTITION_COLUMN, clustered_for_write, conform, ensure_database, publish_view
from reelpulse.sources.tables import read_parquet

STATE = f"table_name string, load string, {PARTITION_COLUMN} date, n_rows long, number int"
#: The load that stands for data attached from elsewhere.
ATTACHED = "attached"


class Folder(NamedTuple):
    """A folder in use: one load of a table, or one date of it."""

    table_name: str
    load: str
    snapshot_date: dt.date | None
    n_rows: int


@dataclass(frozen=True)
class Table:
    """A stored table. It is partitioned by ``snapshot_date`` if it has that column.

    ``private`` columns are kept in the files and left out of the published view.
    """

    schema: StructType
    private: tuple[str, ...] = ()

    @property
    def dated(self) -> bool:
        return PARTITION_COLUMN in self.schema.fieldNames()


class Warehouse:
    """The stored tables of one folder, opened in their latest state.

    ``attached`` names Parquet datasets that belong to a table without being
    copied; their rows are counted once, when the warehouse is created.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, Table], attached: dict[str, str] | None = None):
        self.spark, self.root, self.tables, self.attached = spark, root.rstrip("/"), tables, attached or {}
        self.database = f"reelpulse_{hashlib.sha1(self.root.encode()).hexdigest()[:12]}"
        ensure_database(spark, self.database, f"{self.root}/catalog")
        try:
            states = spark.read.schema(STATE).parquet(f"{self.root}/states")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            self._create()
        else:
            self.number = states.agg(F.max("number")).first()[0]
            rows = states.filter(F.col("number") == self.number).drop("number").collect()
            self.folders = [Folder(*row) for row in rows if row.load]
            self._publish(self.tables)

    def _create(self) -> None:
        for name, table in self.tables.items():
            # A file without rows tells readers of the folder its columns.
            self.spark.createDataFrame([], f"{table.schema.toDDL()}, load string").write.mode("overwrite").parquet(f"{self.root}/{name}")
        self.number, self.folders = 0, []
        self._commit([Folder(name, ATTACHED, *row) for name in self.attached for row in rows_by_date(self.read([Folder(name, ATTACHED, None, 0)]))])

    def _commit(self, folders: list[Folder]) -> None:
        """Make these folders the tables' contents. The file that says so appears whole or not at all."""
        number = self.number + 1
        rows = self.spark.createDataFrame([Folder("", "", None, 0), *folders], STATE.removesuffix(", number int"))
        rows.coalesce(1).write.parquet(f"{self.root}/states/number={number}")
        changed = {f.table_name for f in {*folders} ^ {*self.folders}}
        self.number, self.folders = number, folders
        self._publish(changed if number > 1 else self.tables)

    def name(self, table: str) -> str:
        """A table's name in the catalog."""
        return f"`{self.database}`.`{table}`"

    def _publish(self, names: Iterable[str]) -> None:
        """Show the current contents of tables under their names."""
        day = f"CAST({PARTITION_COLUMN} AS date)"
        for name in names:
            table = self.tables[name]
            columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in table.schema if f.name not in table.private)
            same = f" AND {day} <=> of_date" if table.dated else ""
            select = (
                f"SELECT {columns} FROM parquet.`{self.root}/{name}` LEFT SEMI JOIN (SELECT load AS of_load, {PARTITION_COLUMN} AS of_date "
                f"FROM parquet.`{self.root}/states/number={self.number}` WHERE table_name = '{name}') ON load = of_load{same}"
            )
            if name in self.attached:
                select += f" UNION ALL SELECT {columns} FROM parquet.`{self.attached[name]}`"
            publish_view(self.spark, self.name(name), select)

    def read(self, folders: Iterable[Folder]) -> DataFrame:
        """The rows of some folders of one table."""
        folders = list(folders)
        table, base = self.tables[folders[0].table_name], f"{self.root}/{folders[0].table_name}"
        day = lambda f: f"/{PARTITION_COLUMN}={f.snapshot_date or '__HIVE_DEFAULT_PARTITION__'}" if table.dated else ""
        own = [f"{base}/load={f.load}{day(f)}" for f in folders if f.load != ATTACHED]
        parts = []
        if own:
            parts.append(self.spark.read.schema(table.schema).option("basePath", base).parquet(*own).select(*table.schema.fieldNames()))
        if any(f.load == ATTACHED for f in folders):
            parts.append(read_parquet(self.spark, self.attached[folders[0].table_name], table.schema))
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def table(self, name: str, folders: Iterable[Folder] | None = None) -> DataFrame:
        """A table as it was when the warehouse was opened or last changed."""
        found = [f for f in (self.folders if folders is None else folders) if f.table_name == name]
        return self.read(found) if found else self.spark.createDataFrame([], self.tables[name].schema)

    @contextmanager
    def change(self) -> Iterator["Changes"]:
        """Changes to any number of tables, made together when the block ends without an error."""
        changes = Changes(self)
        yield changes
        if changes.folders != self.folders:
            self._commit(changes.folders)


class Changes:
    """New contents of tables, seen by nobody else before they are committed."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse, self.folders = warehouse, list(warehouse.folders)

    def table(self, name: str, dates: Iterable[dt.date | None] | None = None) -> DataFrame:
        """A table with the changes made so far, or some of its dates."""
        rows = self.warehouse.table(name, [f for f in self.folders if dates is None or f.load == ATTACHED or f.snapshot_date in dates])
        return rows if dates is None else rows.filter(on_dates(dates))

    def folders_of(self, name: str) -> list[Folder]:
        return [f for f in self.folders if f.table_name == name]

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows under the table's schema. Their number by date comes from the files' footers."""
        warehouse, table, load = self.warehouse, self.warehouse.tables[name], f"L{uuid.uuid4().hex}"
        path, days = f"{warehouse.root}/{name}/load={load}", [PARTITION_COLUMN] if table.dated else []
        clustered_for_write(conform(df, table.schema), days).write.partitionBy(*days).parquet(path)
        written = warehouse.spark.read.schema(table.schema).parquet(path)
        found = rows_by_date(written) if table.dated else [(None, written.count())]
        self.folders += [Folder(name, load, day, n) for day, n in found if n]

    def replace(self, name: str, df: DataFrame, dates: Iterable[dt.date | None] | None = None) -> None:
        """Put rows in place of the whole table, or of some of its dates."""
        dates = None if dates is None else set(dates)
        kept = [f for f in self.folders if f.table_name != name or dates is not None and f.snapshot_date not in dates]
        before = len(self.folders)
        self.append(name, df)
        self.folders = kept + self.folders[before:]

    def withdraw(self, name: str, keys: DataFrame, on: Sequence[str]) -> set[dt.date | None]:
        """Remove the rows whose columns ``on`` are in ``keys``. Only dates that hold some are written again; returns them.

        Attached data stays as it is.
        """
        own = [f for f in self.folders_of(name) if f.load != ATTACHED]
        if not own:
            return set()
        rows = self.warehouse.read(own)
        dates = {r[0] for r in rows.join(keys, list(on), "left_semi").select(PARTITION_COLUMN).distinct().collect()}
        touched = [f for f in own if f.snapshot_date in dates]
        if touched:
            self.append(name, self.warehouse.read(touched).join(keys, list(on), "left_anti"))
            self.folders = [f for f in self.folders if f not in touched]
        return dates


def on_dates(dates: Iterable[dt.date | None]) -> Column:
    """Whether a row has one of these snapshot dates, of which one may be null."""
    day, dates = F.col(PARTITION_COLUMN), set(dates)
    known = day.isin([d for d in dates if d is not None])
    return known | day.isNull() if None in dates else known


def rows_by_date(df: DataFrame) -> list[tuple[dt.date | None, int]]:
    """Rows per ``snapshot_date``, one entry per date."""
    return [tuple(r) for r in df.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1))).collect()]
