"""Exceptions raised to abort a job."""


class DepotlensError(Exception):
    """Base class for all depotlens errors."""


class MissingColumnError(DepotlensError):
    """A table is missing a required column."""


class MalformedFileError(DepotlensError):
    """A file cannot be loaded without losing or changing rows."""


class CoverageError(DepotlensError):
    """Geolocation coverage is too low for warehouse planning."""


class ConvergenceError(DepotlensError):
    """Clustering failed to converge."""


class PublishError(DepotlensError):
    """Publishing failed before all collections were replaced. Publish again to recover."""


class VersionError(DepotlensError):
    """The requested version or collection does not exist in the store."""
