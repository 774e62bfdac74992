"""The output directory that holds the tables and reports of a single job run."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from searchrank import files
from searchrank.cluster import new_folder

logger = logging.getLogger("searchrank")


class OutputStore:
    """Named outputs under ``folder``. Each is written atomically and never overwritten."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else new_folder(spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def claim(self, **arguments: object) -> None:
        """Record the arguments of a resumable run, and raise if it is resumed with different ones."""
        current_args = {name: str(value) for name, value in arguments.items()}
        if not self.has("run.json"):
            files.write_json(self.spark, self.path("run.json"), current_args)
        elif (
            previous_args := files.read_json(self.spark, self.path("run.json"))
        ) != current_args:
            raise ValueError(
                f"{self.folder} holds the stages of another run: {previous_args}"
            )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to ``<name>.parquet`` and return the data read back."""
        path = self.path(f"{name}.parquet")
        with files.publishing(self.spark, path) as staging_path:
            df.write.parquet(staging_path)
        return self.spark.read.schema(df.schema).parquet(path)

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the table ``name`` if a previous run completed it; otherwise build and store it."""
        if not self.has(f"{name}.parquet"):
            return self.store(name, build())
        logger.info("reusing the finished stage %s", name)
        return self.spark.read.parquet(self.path(f"{name}.parquet"))

    def report(self, name: str, level: int = logging.INFO, **metrics: object) -> None:
        """Log ``metrics`` and write them to ``reports/<name>.json`` unless it already exists."""
        logger.log(level, "%s: %s", name, metrics)
        if not self.has(f"reports/{name}.json"):
            files.write_json(self.spark, self.path(f"reports/{name}.json"), metrics)
