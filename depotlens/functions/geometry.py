"""Planar geometry on latitude and longitude. Distances are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from depotlens.functions.statistics import weighted_mean


def squared_distance_to(latitude: Column, longitude: Column) -> Column:
    """Return the squared distance from a row's ``latitude`` and ``longitude`` to the given coordinates."""
    delta_lat = col("latitude") - latitude
    delta_lng = col("longitude") - longitude
    return delta_lat * delta_lat + delta_lng * delta_lng


def squared_distance_to_centre() -> Column:
    """Return the squared distance from a row's coordinates to its ``centre_lat`` and ``centre_lng``."""
    return squared_distance_to(col("centre_lat"), col("centre_lng"))


def distance_to_centre() -> Column:
    """Return the distance from a row's coordinates to its ``centre_lat`` and ``centre_lng``."""
    return sqrt(squared_distance_to_centre())


def mean_position(weight_col: str = "n_points") -> list[Column]:
    """Return aggregate expressions for a group's total weight and weighted mean latitude and longitude."""
    means = [
        weighted_mean(axis, weight_col).alias(axis)
        for axis in ("latitude", "longitude")
    ]
    return [F.sum(weight_col).alias(weight_col), *means]
