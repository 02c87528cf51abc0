"""Named table storage in a namespace (a Spark database).

Every store writes a new folder, and only a finished one becomes the table: the
catalog entry is then pointed at it. So readers always see one whole version,
a store that stops midway leaves the table as it was, and several stores of the
same table can run at once (the last to finish counts). Earlier versions stay
on disk until a retention job of the cluster removes them.

A table can also consist of named parts, such as the batches it was loaded from.
Its catalog entry is a view that lists the folder of every part. Any change of
parts replaces that one entry, so several parts change at the same moment.

Rows that are grouped by one column again and again can be stored in buckets: files by a
hash of that column. Spark then groups and joins them where they are, without a shuffle.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Stores of one session publish one after another; writing itself runs in parallel.
_PUBLISHING = threading.Lock()
# The column that names a row's part, for readers of the view.
PART = "load_part"
# Properties of the view that hold a part's folder, and the columns.
FOLDER, SCHEMA = "folder of ", "columns of parts"
# The column that numbers the partitions of a table in buckets, and the buckets of each partition.
NUMBER, BUCKETS = "load_number", 48


def _quoted(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class TableStore:
    """Store and read tables by name within one namespace.

    ``root`` is the shared folder holding the namespace's tables; it defaults
    to the session's warehouse folder.
    """

    def __init__(self, spark: SparkSession, namespace: str, root: str | None = None):
        self.spark = spark
        self.namespace = namespace
        self.location = f"{(root or spark.conf.get('spark.sql.warehouse.dir')).rstrip('/')}/{namespace}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")

    def qualified(self, name: str) -> str:
        return f"`{self.namespace}`.`{name}`"

    def write(self, df: DataFrame, name: str, comment: str | None = None, part: str | None = None) -> DataFrame:
        """Replace table ``name`` by ``df`` with an optional description, and return the version just written.

        With ``part``, ``df`` becomes the table's only part, beside which :meth:`write_parts` can put others.
        """
        path = self._stored(df, name)
        with _PUBLISHING:
            if part is None:
                self._publish(name, path, df.schema, comment)
            else:
                self._publish_parts(name, {part: path}, df.schema, comment)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_part(self, df: DataFrame, name: str, part: str) -> DataFrame:
        """Add ``df`` to a table stored in parts, or replace the part of that name, and return the part's rows."""
        self.write_parts({part: df}, name)
        return self.read_part(name, part)

    def write_parts(self, tables: dict[str, DataFrame], name: str, dropped: set[str] = frozenset()) -> None:
        """Add or replace parts and drop others, all at the same moment; further parts are not touched.

        A table that does not exist yet is made.
        """
        new = {part: self._stored(df, name) for part, df in tables.items()}
        with _PUBLISHING:
            kept = {part: path for part, path in self.parts(name).items() if part not in dropped}
            schema = next((df.schema for df in tables.values()), None) or self._part_schema(name)
            self._publish_parts(name, kept | new, schema, self.comment(name) if self.exists(name) else None)

    def write_buckets(self, df: DataFrame, name: str, by: str) -> tuple[str, str]:
        """Store ``df`` in buckets of ``by`` as a new table, and return its qualified name and its folder.

        Every task writes its own file per bucket, so no row is shuffled; there is one task per core to keep files few.
        """
        version = uuid.uuid4().hex
        table, path = self.qualified(f"{name}_{version}"), f"{self.location}/{name}/{version}"
        (df.coalesce(self.spark.sparkContext.defaultParallelism).write.format("parquet")
         .bucketBy(BUCKETS, by).sortBy(by).option("path", path).saveAsTable(table))
        return table, path

    def numbers(self, name: str) -> set[int]:
        """The numbers under which :meth:`add_number` has added rows."""
        return {int(r[0].split("=")[1]) for r in self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}").collect()} if self.exists(name) else set()

    def add_number(self, df: DataFrame, name: str, number: int, by: str) -> None:
        """Add ``df`` to a table in buckets of ``by``; its rows appear at once, with ``number`` in the column ``load_number``."""
        written, path = self.write_buckets(df, name, by)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        with _PUBLISHING:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({columns}, {NUMBER} int) USING parquet PARTITIONED BY ({NUMBER}) "
                           f"CLUSTERED BY (`{by}`) SORTED BY (`{by}`) INTO {BUCKETS} BUCKETS LOCATION {_quoted(f'{self.location}/{name}')}")
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD IF NOT EXISTS PARTITION ({NUMBER} = {number}) LOCATION {_quoted(path)}")
            self.forget(written)

    def drop_number(self, name: str, number: int) -> None:
        """Take the rows of ``number`` out of the table; their files stay."""
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS PARTITION ({NUMBER} = {number})")

    def forget(self, table: str) -> None:
        """Remove the catalog entry that :meth:`write_buckets` made; the files stay."""
        self.spark.sql(f"DROP TABLE {table}")

    def replace_keys(self, df: DataFrame, name: str, part: str, keys: list[Column],
                     derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> DataFrame:
        """Add ``df`` as a part whose rows take the place of all rows with the same ``keys``, and return its rows.

        One job writes all parts that hold such rows anew, and they change at the
        moment when the new part appears. Calling it again, also after a stop, gives the
        same table. Rows with a NULL key replace nothing.

        ``derived`` names further tables whose parts are built, each by the given function, from the parts
        of the same name here. Their changed parts are built anew and appear first, so that a call after a
        stop finds the rows to replace and builds them again.
        """
        path, schema = self._stored(df, name), df.schema
        new = self.spark.read.schema(schema).parquet(path)
        named = [key.alias(f"key_{i}") for i, key in enumerate(keys)]
        replaced = new.select(*named).dropna().distinct()
        same = reduce(Column.__and__, [key == F.col(f"key_{i}") for i, key in enumerate(keys)])
        others = [other for other in self.parts(name) if other != part]
        changed: dict[str, str | None] = {}
        if others:
            rows = reduce(DataFrame.union, [self.read_part(name, other).withColumn("part_number", F.lit(i)) for i, other in enumerate(others)])
            touched = [r[0] for r in rows.join(replaced, same, "left_semi").select("part_number").distinct().collect()]
            folder = f"{self.location}/{name}/{uuid.uuid4().hex}"
            rows.where(F.col("part_number").isin(touched)).join(replaced, same, "left_anti").write.partitionBy("part_number").parquet(folder)
            left = self.spark.read.schema(rows.schema).parquet(folder).select("part_number").distinct().collect()
            changed = dict.fromkeys(others[i] for i in touched) | {others[r[0]]: f"{folder}/part_number={r[0]}" for r in left}
        now = changed | {part: path}
        for table, build in (derived or {}).items():
            self.write_parts({p: build(self.spark.read.schema(schema).parquet(f)) for p, f in now.items() if f}, table,
                             {p for p, f in now.items() if not f})
        with _PUBLISHING:
            parts = self.parts(name) | now
            self._publish_parts(name, {p: f for p, f in parts.items() if f}, schema, self.comment(name))
        return new

    def _stored(self, df: DataFrame, name: str) -> str:
        """Write to a new folder of the table."""
        path = f"{self.location}/{name}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return path

    @staticmethod
    def folder(stored: DataFrame) -> str:
        """The name of the folder that holds rows returned by :meth:`write`; no two stores share it."""
        return stored.inputFiles()[0].rsplit("/", 2)[1]

    def _properties(self, name: str) -> dict[str, str]:
        if not self.exists(name):
            return {}
        return {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()}

    def parts(self, name: str) -> dict[str, str]:
        """The parts of a table with their folders; none for a table that is not stored in parts."""
        return {key[len(FOLDER):]: path for key, path in self._properties(name).items() if key.startswith(FOLDER)}

    def note(self, name: str, key: str) -> str | None:
        """What :meth:`set_note` kept with a table stored in parts; any change of its parts clears all notes."""
        return self._properties(name).get(key)

    def set_note(self, name: str, key: str, text: str) -> None:
        self.spark.sql(f"ALTER VIEW {self.qualified(name)} SET TBLPROPERTIES ({_quoted(key)} = {_quoted(text)})")

    def version(self, name: str) -> str:
        """A text that differs after every store of the table."""
        if not self.exists(name):
            return ""
        if parts := self.parts(name):
            return str(sorted(parts.items()))
        return self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").where("col_name = 'Location'").first()[1]

    def _part_schema(self, name: str) -> StructType:
        return StructType.fromDDL(self._properties(name)[SCHEMA])

    def _publish_parts(self, name: str, parts: dict[str, str], schema: StructType, comment: str | None) -> None:
        """Make finished folders the table's parts by replacing its view."""
        if self.exists(name) and not self._is_view(name):
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        columns = ", ".join(f"`{c}`" for c in schema.names)
        rows = " UNION ALL ".join(f"SELECT {columns}, {_quoted(part)} AS {PART} FROM parquet.`{path}`" for part, path in parts.items())
        properties = {SCHEMA: ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)} | {
            FOLDER + part: path for part, path in parts.items()}
        listed = ", ".join(f"{_quoted(key)} = {_quoted(value)}" for key, value in properties.items())
        said = "" if comment is None else f"COMMENT {_quoted(comment)} "
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} {said}TBLPROPERTIES ({listed}) AS {rows}")

    def _is_view(self, name: str) -> bool:
        return self.spark.catalog.getTable(f"{self.namespace}.{name}").tableType == "VIEW"

    def _describe(self, name: str, comment: str | None) -> None:
        if comment != self.comment(name):
            self.spark.sql(f"COMMENT ON TABLE {self.qualified(name)} IS {'NULL' if comment is None else _quoted(comment)}")

    def _publish(self, name: str, path: str, schema: StructType, comment: str | None) -> None:
        """Point the table at a finished folder; only a change of columns needs a new entry."""
        if self.exists(name) and self._is_view(name):
            self.spark.sql(f"DROP VIEW {self.qualified(name)}")
        if self.exists(name) and self._columns(self.spark.table(self.qualified(name)).schema) == self._columns(schema):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(self.qualified(name))
            self._describe(name, comment)
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self.spark.catalog.createTable(f"{self.namespace}.{name}", path=path, source="parquet", schema=schema,
                                       description=comment)

    @staticmethod
    def _columns(schema: StructType) -> list[tuple[str, str]]:
        return [(f.name, f.dataType.simpleString()) for f in schema.fields]

    def read(self, name: str) -> DataFrame:
        """Read a stored table by name, without the names of its parts."""
        parts = self.parts(name)
        return self.read_part(name, *parts) if parts else self.spark.table(self.qualified(name))

    def read_part(self, name: str, *parts: str) -> DataFrame:
        """The rows of some parts of a table, in one scan."""
        folders = self.parts(name)
        return self.spark.read.schema(self._part_schema(name)).parquet(*(folders[part] for part in parts))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{name}")

    def comment(self, name: str) -> str | None:
        """The stored table description, or None."""
        return self.spark.catalog.getTable(f"{self.namespace}.{name}").description


def scan_table(spark: SparkSession, name: str, namespace: str | None = None) -> DataFrame:
    """Read a stored table by bare or qualified name."""
    return spark.table(f"`{namespace}`.`{name}`" if namespace else name)
