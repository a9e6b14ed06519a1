"""A folder of versioned Parquet tables with all-or-nothing replacement.

Each table lives at ``{root}/{name}/v{N}``.  A write goes to a new version
folder and becomes visible only when Spark's job commit has written its
``_SUCCESS`` marker; readers always take the highest committed version.  A
job killed mid-write therefore leaves the previous version in force, and a
table is never read while it is being written (merges read version N and
write version N+1).  Old versions are kept; retention is left to the
operator of the folder.

Written tables also cut the lineage of the plans that produced them: later
layers read the stored Parquet, not the plan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_PREFIX = "v"


class TableStore:
    """Named tables under one root folder (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    # -------------------------------------------------------------- versions
    def _versions(self, name: str, committed_only: bool = True) -> list[int]:
        base = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(base):
            return []
        out = []
        for st in self._fs.listStatus(base):
            leaf = st.getPath().getName()
            if not (st.isDirectory() and leaf.startswith(VERSION_PREFIX) and leaf[1:].isdigit()):
                continue
            if committed_only and not self._fs.exists(self._Path(st.getPath(), "_SUCCESS")):
                continue
            out.append(int(leaf[1:]))
        return sorted(out)

    def version(self, name: str) -> int | None:
        """Highest committed version of a table, None if it was never written."""
        v = self._versions(name)
        return v[-1] if v else None

    def names(self, folder: str) -> list[str]:
        """Names of the tables directly under ``folder``."""
        base = self._Path(f"{self.root}/{folder}")
        found = self._fs.listStatus(base) if self._fs.exists(base) else []
        return sorted(st.getPath().getName() for st in found if st.isDirectory())

    def exists(self, name: str) -> bool:
        return self.version(name) is not None

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/{VERSION_PREFIX}{version:06d}"

    # ---------------------------------------------------------------- access
    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Current version; an empty frame of ``schema`` if never written."""
        v = self.version(name)
        if v is None:
            if schema is None:
                raise FileNotFoundError(f"table {name} has not been written under {self.root}")
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.parquet(self.path(name, v))
        if schema is not None:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        return df

    def write(self, name: str, df: DataFrame, parts: str | None = None) -> int:
        """Write ``df`` as the next version; returns the new version number.

        With ``parts``, a column, the version only holds the parts of the table that
        changed: read such a table with ``read_parts``.
        """
        every = self._versions(name, committed_only=False)
        nxt = (every[-1] + 1) if every else 1
        df.write.mode("errorifexists").parquet(self.path(name, nxt), partitionBy=parts)
        return nxt

    def read_parts(self, name: str, schema: str) -> DataFrame:
        """The newest rows of every part of a table written part by part."""
        newest = {}
        for v in self._versions(name):
            folder = self.path(name, v)
            newest |= {part: f"{folder}/{part}" for part in self.names(folder.removeprefix(f"{self.root}/"))}
        if not newest:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*newest.values())

    def replace(self, name: str, df: DataFrame, keep_if_empty: bool = True) -> bool:
        """Replace a table's rows.  An empty ``df`` leaves an existing table
        as it is when ``keep_if_empty`` (returns False then).

        The rows are written once, to a private folder beside the versions;
        the row count comes from the written Parquet footers, and only a
        non-empty result (or a first load) is renamed into place.  The plan
        is therefore computed once, not once to test emptiness and again to
        write.
        """
        if not (keep_if_empty and self.exists(name)):
            self.write(name, df)
            return True
        tmp = f"{self.root}/{name}/_incoming-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(tmp)
        rows = self.spark.read.parquet(tmp).count()
        if rows == 0:
            self._fs.delete(self._Path(tmp), True)
            return False
        every = self._versions(name, committed_only=False)
        nxt = (every[-1] + 1) if every else 1
        if not self._fs.rename(self._Path(tmp), self._Path(self.path(name, nxt))):
            raise OSError(f"could not publish {tmp}")
        return True

    def count(self, name: str) -> int:
        return self.read(name).count() if self.exists(name) else 0
