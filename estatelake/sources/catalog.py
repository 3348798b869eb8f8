"""Catalog tables of the three layers.

A ``Lakehouse`` names a root folder and the bronze, silver and gold
databases.  Each write of a table goes to a new folder beneath
``<root>/<database>.db/<table>``, as Parquet or another file format; the
catalog entry is pointed at it once the write has succeeded.  A version's
files never change, so readers and other runs keep what they read, and a
failed write leaves the table as it was.  Where the schema stays, the entry
changes in one step; otherwise the new entry waits under another name, from
which the next reader takes it if the run stopped before the exchange.
Tables can also grow by deliveries, each a partition of its own.  The root defaults to the
session's warehouse folder, which on a cluster is shared storage.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Runs of one process take turns at changing catalog entries.
_SWITCH = threading.RLock()
# Name of a new catalog entry until it takes the old one's place.
NEXT = "__next"
# Partition column of tables that grow by deliveries, and the delivery that a full load counts as.
DELIVERY, FULL_LOAD = "delivery", "full-load"


@dataclass(frozen=True)
class Version:
    """A written version of a table that readers do not see yet."""

    database: str
    table: str
    location: str
    rows: DataFrame
    partition_by: tuple[str, ...] = ()


@dataclass
class Lakehouse:
    """The tables of the three layers, as one run sees them.

    A table that this object has written reads as the version it wrote,
    whatever other runs store meanwhile; any other table reads as the
    catalog has it.
    """

    spark: SparkSession
    root: str | None = None
    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"
    fmt: str = "parquet"
    _created: set = field(default_factory=set, repr=False)
    _written: dict = field(default_factory=dict, repr=False)
    # Folders that this object wrote: per table those in use, and those that a later version replaced.
    _folders: dict = field(default_factory=dict, repr=False)
    _replaced: list = field(default_factory=list, repr=False)

    def __post_init__(self) -> None:
        if self.root is None:
            self.root = self.spark.conf.get("spark.sql.warehouse.dir")
        self.root = self.root.rstrip("/")

    def location(self, database: str, table: str) -> str:
        return f"{self.root}/{database}.db/{table}"

    def ensure_database(self, database: str) -> None:
        """Create the database (namespace) if it is absent."""
        if database not in self._created:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/{database}.db'")
            self._created.add(database)

    def name(self, database: str, table: str) -> str:
        return f"`{database}`.`{table}`"

    def overwrite(self, df: DataFrame, database: str, table: str, partition_by: list[str] | None = None,
                  keep_schema: bool = False) -> DataFrame:
        """Replace a table's rows (and schema); returns the stored table.

        With ``keep_schema`` an existing table's schema must equal the new
        rows' schema, so a changed input cannot silently retype a table.
        """
        if keep_schema:
            self._check_schema(df, database, table)
        return self.publish(self.write(df, database, table, partition_by))

    def _check_schema(self, df: DataFrame, database: str, table: str) -> None:
        if self.exists(database, table):
            current = [f for f in self.spark.table(self.name(database, table)).schema if f.name != DELIVERY]
            if [(f.name, f.dataType) for f in current] != [(f.name, f.dataType) for f in df.schema]:
                raise ValueError(f"schema of {database}.{table} would change: {current} -> {df.schema.simpleString()}")

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """A writer of this lakehouse's files; columnar ones are compressed with Zstandard, a third smaller than by default."""
        writer = df.write.format(self.fmt)
        return writer.option("compression", "zstd") if self.fmt in ("parquet", "orc") else writer

    def write(self, df: DataFrame, database: str, table: str, partition_by: list[str] | None = None) -> Version:
        """Write a new version; readers keep the current one until :meth:`publish`."""
        self.ensure_database(database)
        target = f"{self.location(database, table)}/version-{uuid.uuid4().hex}"
        self.wrote(database, table, target)
        self.writer(df).partitionBy(*partition_by or []).save(target)
        return Version(database, table, target, self.spark.read.schema(df.schema).format(self.fmt).load(target),
                       tuple(partition_by or ()))

    def publish(self, version: Version) -> DataFrame:
        """Make a written version the table's current one; the files of earlier ones stay."""
        database, table, schema = version.database, version.table, version.rows.schema
        name = self.name(database, table)
        with _SWITCH:
            if self.exists(database, table) and not version.partition_by and not self.partitions(database, table) \
                    and self.spark.table(name).schema == schema:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{version.location}'")
            else:
                following = self._create_next(database, table, schema, version.partition_by, version.location)
                if version.partition_by:
                    self.spark.sql(f"ALTER TABLE {following} RECOVER PARTITIONS")
                self._exchange(database, table)
        self._written[database, table] = version.location, schema
        folders = self._folders.get((database, table), [])
        self._replaced += [folder for folder in folders if folder != version.location]
        self._folders[database, table] = [version.location]
        return self.table(database, table)

    def _create_next(self, database: str, table: str, schema: StructType, partition_by: Sequence[str], location: str) -> str:
        following = self.name(database, table + NEXT)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        partitions = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        self.spark.sql(f"DROP TABLE IF EXISTS {following}")
        self.spark.sql(f"CREATE TABLE {following} ({columns}) USING {self.fmt} {partitions} LOCATION '{location}'")
        return following

    def _exchange(self, database: str, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(database, table)}")
        self._take_next(database, table)

    def _take_next(self, database: str, table: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(database, table + NEXT)} RENAME TO {self.name(database, table)}")

    def partitions(self, database: str, table: str) -> list[str]:
        """Names of the partition columns."""
        return [c.name for c in self.spark.catalog.listColumns(f"{database}.{table}") if c.isPartition]

    def deliveries(self, database: str, table: str) -> set[str]:
        """Ids of the deliveries that a table holds."""
        if not self.exists(database, table) or self.partitions(database, table) != [DELIVERY]:
            return set()
        return {r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.name(database, table)}").collect()}

    def append(self, df: DataFrame, database: str, table: str, delivery: str) -> None:
        """Add a delivery's rows as a partition of their own, once; no stored row is written again.

        A table from a full load is taken over as it lies, as the first partition.
        """
        if not re.fullmatch(r"[\w.-]+", delivery, re.ASCII):
            raise ValueError(f"a delivery id holds letters, digits, '_', '.' and '-' only: {delivery!r}")
        if delivery in self.deliveries(database, table):
            return
        self._check_schema(df, database, table)
        self.ensure_database(database)
        name = self.name(database, table)
        with _SWITCH:
            loaded = self.exists(database, table)
            if not loaded or self.partitions(database, table) != [DELIVERY]:
                schema = StructType([*df.schema, StructField(DELIVERY, StringType())])
                following = self._create_next(database, table, schema, [DELIVERY],
                                              f"{self.location(database, table)}/deliveries-{uuid.uuid4().hex}")
                if loaded:
                    place = next(r.data_type for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
                                 if r.col_name == "Location")
                    self.spark.sql(f"ALTER TABLE {following} ADD PARTITION ({DELIVERY}='{FULL_LOAD}') LOCATION '{place}'")
                self._exchange(database, table)
        target = f"{self.location(database, table)}/delivery-{uuid.uuid4().hex}"
        self.wrote(database, table, target)
        self.writer(df).save(target)
        self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({DELIVERY}='{delivery}') LOCATION '{target}'")
        self.forget(database, table)

    def wrote(self, database: str, table: str, folder: str) -> None:
        """Remember a folder made for a table, so that it can be deleted once it is replaced."""
        self._folders.setdefault((database, table), []).append(folder)

    def delete_replaced_files(self) -> None:
        """Delete the folders that this object wrote and has replaced since; DataFrames on them can no longer be read."""
        while self._replaced:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._replaced[-1])
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._replaced.pop()

    def tables(self) -> list[tuple[str, str]]:
        """Database and name of every stored table of the three layers."""
        catalog = self.spark.catalog
        return [(database, t.name) for database in (self.bronze, self.silver, self.gold) if catalog.databaseExists(database)
                for t in catalog.listTables(database) if not t.isTemporary and not t.name.endswith(NEXT)]

    def forget(self, database: str, table: str) -> None:
        """Read a table as the catalog has it again, after changing its partitions there."""
        self._written.pop((database, table), None)

    def table(self, database: str, table: str) -> DataFrame:
        """The version this run wrote, or the catalog's, with its file listing refreshed (streams may have added files)."""
        if (database, table) in self._written:
            target, schema = self._written[database, table]
            return self.spark.read.schema(schema).format(self.fmt).load(target)
        self.exists(database, table)
        self.spark.catalog.refreshTable(f"{database}.{table}")
        return self.spark.table(self.name(database, table))

    def exists(self, database: str, table: str) -> bool:
        """Whether the catalog has the table; an exchange that a stopped run left half done is finished first."""
        catalog = self.spark.catalog
        if catalog.tableExists(f"{database}.{table}"):
            return True
        with _SWITCH:
            if not catalog.tableExists(f"{database}.{table}") and catalog.tableExists(f"{database}.{table}{NEXT}"):
                self._take_next(database, table)
            return catalog.tableExists(f"{database}.{table}")


def layer_inventory(spark: SparkSession, database: str) -> DataFrame:
    """Tables stored in one database with their current row counts (one job for all tables)."""
    names = sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)
    if not names:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    frames = [spark.table(f"`{database}`.`{n}`").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
              .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def lineage_query(spark: SparkSession, table: str) -> DataFrame:
    """Where a stored bronze table's rows came from: row counts per audit-column value."""
    return spark.sql(
        f"SELECT source_file, layer, ingestion_time, count(*) AS row_count "
        f"FROM {table} GROUP BY source_file, layer, ingestion_time")
