"""DataFrame transformations used to build the plans and streaming jobs."""
