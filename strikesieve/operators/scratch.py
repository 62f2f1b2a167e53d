"""Temporary storage for the intermediate tables of operators that run as several Spark jobs."""

import uuid
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from strikesieve.operators.execution import get_checkpoint_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchSpace:
    """A new folder inside `spark.checkpoint.dir`, whose tables outlive any executor, for the length of a `with` block.

    Within the block Spark frees each job's shuffle files as the job ends, so an operator needs the disk of its
    largest step rather than that of all steps. The folder is removed at the end: checkpoint what is to be returned.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{get_checkpoint_dir(spark)}/strikesieve-{uuid.uuid4().hex}"
        self._numbers = count()

    def __enter__(self) -> Self:
        self._setting = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        return self

    def __exit__(self, *_) -> None:
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, self._setting)
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        path = f"{self._folder}/{next(self._numbers)}"
        df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)
