"""Write the side outputs that a job produces in addition to its returned DataFrame."""

from pyspark.sql import DataFrame

from depotlens.operators.frames import map_concurrently
from depotlens.sources import files
from depotlens.sources.scratch import new_persistent_path


def deliver(target: str | None, purpose: str, **tables: DataFrame) -> list[DataFrame]:
    """Write each table to a new Parquet directory ``<target>/<name>`` and return DataFrames backed by those files.

    If no target is given, a new directory under the checkpoint directory is used and its path is logged.
    """
    spark = next(iter(tables.values())).sparkSession
    output_dir = target or new_persistent_path(spark, purpose)

    def write_and_reload(name: str) -> DataFrame:
        tables[name].write.parquet(files.child_path(output_dir, name))
        return spark.read.schema(tables[name].schema).parquet(
            files.child_path(output_dir, name)
        )

    return list(map_concurrently(spark, write_and_reload, list(tables)).values())
