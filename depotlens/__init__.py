"""Marketplace logistics analytics on Spark: cleaning, delivery times, demand and warehouse placement."""

from depotlens.catalog import Catalog
from depotlens.errors import (
    ConvergenceError,
    CoverageError,
    DepotlensError,
    MalformedFileError,
    MissingColumnError,
    PublishError,
    VersionError,
)
from depotlens.functions.sizing import SitePolicy
from depotlens.operators.allocation import Allocation, allocate
from depotlens.operators.clusters import Clusters
from depotlens.operators.kmeans import KMeansSettings
from depotlens.operators.reporting import Metrics, measure
from depotlens.plans.etl import analyse, run_etl
from depotlens.session import build_session
from depotlens.shop import Shop, TimeFormats
from depotlens.sources.documents import DocumentStore
from depotlens.sources.export_lines import ExportFiles
from depotlens.sources.layers import LayeredTable
from depotlens.sources.order_table import OrderTable
from depotlens.sources.scratch import scratch_scope
from depotlens.sources.versions import VersionedStore

__all__ = [
    "Allocation",
    "Catalog",
    "Clusters",
    "ConvergenceError",
    "CoverageError",
    "DepotlensError",
    "DocumentStore",
    "ExportFiles",
    "KMeansSettings",
    "LayeredTable",
    "MalformedFileError",
    "Metrics",
    "MissingColumnError",
    "OrderTable",
    "PublishError",
    "Shop",
    "SitePolicy",
    "TimeFormats",
    "VersionError",
    "VersionedStore",
    "allocate",
    "analyse",
    "build_session",
    "measure",
    "run_etl",
    "scratch_scope",
]
