"""medialoom: Spark jobs that turn raw media-API responses, wiki histories and
traffic archives into date-partitioned analytical tables.

Every job is a DataFrame-to-DataFrame function; the ``plans`` modules wire them
to lake tables read by path.  Nothing here collects data rows to the driver.
"""

__all__ = ["session", "lake"]
