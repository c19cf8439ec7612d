"""Compression options for writing large tables."""

from pyspark.sql import DataFrame

from depotlens.operators.frames import estimate_size_bytes

# Text output is several times a table's estimated size, so compress tables above this threshold.
LARGEST_PLAIN_BYTES = 8 * 1024**2
# Gzip is not splittable (one task decompresses a whole file), so cap the number of records per file.
MOST_FILE_RECORDS = 500_000


def get_text_write_options(table: DataFrame) -> dict[str, str | int]:
    """Return JSON Lines, CSV or text writer options: none for small tables, else gzip with a per-file record limit."""
    if estimate_size_bytes(table) <= LARGEST_PLAIN_BYTES:
        return {}
    return {
        "compression": "gzip",
        "zlib.compress.level": "TWO",
        "maxRecordsPerFile": MOST_FILE_RECORDS,
    }
