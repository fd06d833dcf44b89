"""Physical layout of the star tables for their joins.

songs and artists are bucketed on artist_id with one bucket count, so Spark
joins them bucket by bucket without an exchange; time is bucketed and sorted
on start_time for range scans and joins on the second; users and songplays are
written as they come, by as many tasks as read them. Readers broadcast users
when its measured size permits.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

LAYOUT = {
    "songs": ("bucket", "artist_id", False),
    "artists": ("bucket", "artist_id", False),
    "time": ("bucket", "start_time", True),
    "users": ("plain", None, False),
    "songplays": ("plain", None, False),
}


def write_layout(spark: SparkSession, frames: dict[str, DataFrame], root: str, buckets: int) -> dict[str, str]:
    """Write each frame as an external table under ``root``; return table names."""
    db = f"star_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{root}'")
    names = {}
    for table, df in frames.items():
        kind, key, sort = LAYOUT[table]
        name = f"{db}.{table}"
        path = f"{root}/{table}"
        if kind == "bucket":
            writer = df.repartition(buckets, key).write.bucketBy(buckets, key)
            if sort:
                writer = writer.sortBy(key)
        else:
            # No forced partition count: the number of files grows with the table.
            writer = df.write
        writer.format("parquet").option("path", path).saveAsTable(name)
        names[table] = name
    return names
