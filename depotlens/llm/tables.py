"""Small parameter tables for operators that use only built-in Spark functions."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from depotlens.sources import files
from depotlens.sources.scratch import new_scratch_path


def parameter_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Load driver-side rows via a JSON file in shared scratch storage, so the scan is JVM-only and its size is known."""
    names = StructType.fromDDL(schema).names
    path = files.child_path(new_scratch_path(spark, "parameters"), "rows.json")
    files.write_text(
        spark,
        path,
        "\n".join(json.dumps(dict(zip(names, row, strict=True))) for row in rows),
    )
    return spark.read.json(path, schema, mode="FAILFAST")
