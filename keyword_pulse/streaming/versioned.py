"""Small tables versioned by micro-batch id.

Version ``N`` lives in ``<root>/batch_id=N`` and is complete once Spark's
``_SUCCESS`` marker is there.  Writing version ``N`` again replaces it, and
reading "the newest version before ``N``" makes a replayed micro-batch see
exactly the state it saw the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyword_pulse.session import list_dirs, path_exists

_PREFIX = "batch_id="


class VersionedTable:
    """Every version stays, so a result read lazily stays readable while new ones are written."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def path(self, batch_id: int) -> str:
        return f"{self.root}/{_PREFIX}{batch_id}"

    def newest(self, before: int | None = None) -> int | None:
        """The highest complete version below ``before``.

        The one just before it is tried first, so a running job never lists the versions, however many there are.
        """
        if before is not None and (before <= 0 or path_exists(self.spark, f"{self.path(before - 1)}/_SUCCESS")):
            return before - 1 if before > 0 else None
        ids = [int(name[len(_PREFIX):]) for name in list_dirs(self.spark, self.root) if name.startswith(_PREFIX)]
        ids = sorted((i for i in ids if before is None or i < before), reverse=True)
        return next((i for i in ids if path_exists(self.spark, f"{self.path(i)}/_SUCCESS")), None)

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(self.path(batch_id))

    def read(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path(batch_id))

    def latest(self, before: int | None = None) -> DataFrame:
        """Rows of the newest complete version below ``before`` (all if None)."""
        newest = self.newest(before)
        return self.spark.createDataFrame([], self.schema) if newest is None else self.read(newest)

    def all_versions(self) -> DataFrame:
        """Every complete version, with its ``batch_id``, in one partitioned read.

        A version is begun only when the one before it is complete, so just the last can be unfinished.
        """
        schema = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        columns, newest = ["batch_id", *[f.name for f in self.schema.fields]], self.newest()
        if newest is None:
            return self.spark.createDataFrame([], schema).select(*columns)
        return self.spark.read.schema(schema).parquet(self.root).where(F.col("batch_id") <= newest).select(*columns)

    def upsert(self, changed: DataFrame, key: list[str], batch_id: int) -> None:
        """Version ``batch_id`` = previous version with ``changed`` rows replaced or added."""
        prev = self.latest(before=batch_id)
        merged = prev.join(changed.select(*key), key, "left_anti").unionByName(
            changed.select(*[f.name for f in self.schema.fields])
        )
        self.write(merged, batch_id)
