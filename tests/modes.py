"""Alternative execution modes that override the test session's default configuration."""

from contextlib import contextmanager

import pytest

from depotlens.operators import frames, joins, point_tiles, quantiles
from depotlens.session import temporary_settings

NO_CODEGEN_CONFIG = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}
COMPILED = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.factoryMode": "FALLBACK",
}
# Disable AQE coalescing so that small shuffles keep all their partitions, as large ones would.
UNCOALESCED = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@contextmanager
def paths_for_large_data(spark):
    """Force the large-data code paths on small tables: salted joins, materialized summaries and extra passes."""
    no_broadcast_config = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with pytest.MonkeyPatch.context() as patch, temporary_settings(
        spark, no_broadcast_config
    ):
        patch.setattr(frames, "ALWAYS_BROADCAST_BYTES", -1)
        patch.setattr(frames, "SUMMARY_ROW_LIMIT", 3)
        patch.setattr(joins, "MIN_ROWS_PER_PIECE", 1)
        patch.setattr(point_tiles, "MOST_GATHERED_ROWS", 0)
        patch.setattr(quantiles, "BUCKETS_PER_DOUBLING", 2)
        patch.setattr(quantiles, "BUCKETS_PER_RANGE", 16)
        yield
