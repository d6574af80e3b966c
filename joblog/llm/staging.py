"""Intermediate tables in the shared folder that the session names.

Writing a result that several later steps read cuts its lineage: a lost
executor then costs a reread, not a recomputation.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from joblog.session import checkpoint_root


LEAN = {
    # Shuffle files go as soon as their query has ended.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both sides of a Python task hold a whole batch, so long texts call for small ones.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Change settings of the session for a while."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def tidy(spark: SparkSession) -> AbstractContextManager[None]:
    """Run queries with little disk and memory."""
    return settings(spark, LEAN)


class Staging:
    """A fresh folder below ``spark.checkpoint.dir`` for one run of one job."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/joblog-llm/{job}/{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and read it back."""
        with tidy(self.spark):
            df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        """Delete tables of this run that nothing reads any more."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
