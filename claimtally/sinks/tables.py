"""Tables that are fully overwritten, so that a rerun leaves no stale or duplicate rows."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from claimtally.functions.text import quoted
from claimtally.operators.lineage import is_in_checkpoint_dir
from claimtally.session import is_local
from claimtally.sources.files import is_local_path
from claimtally.sources.tables import table_path


def write_parquet_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Overwrite the Parquet table ``name`` in ``data_dir``, and return a DataFrame that reads from it."""
    path = table_path(data_dir, name)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a catalog database if it does not exist. Without ``location``, it goes in the warehouse directory.

    On a cluster, local paths are rejected, because each executor would write to its own disk. A shared mount cannot
    be detected from its path, but ``spark.checkpoint.dir`` must be shared, so paths under it are allowed.
    """
    if not is_local(spark):
        exists = spark.catalog.databaseExists(quoted(database))
        database_dir = (
            spark.catalog.getDatabase(quoted(database)).locationUri
            if exists
            else location
        )
        database_dir = database_dir or spark.conf.get("spark.sql.warehouse.dir")
        if is_local_path(spark, database_dir) and not is_in_checkpoint_dir(
            spark, database_dir
        ):
            raise ValueError(
                f"{database_dir} is not shared by the executors; give the database another location"
            )
    if location:
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION :path",
            {"path": location},
        )
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")


def replace_table(df: DataFrame, name: str, database: str) -> DataFrame:
    """Overwrite a catalog table, creating its database if needed, and return a DataFrame that reads from it."""
    spark = df.sparkSession
    create_database(spark, database)
    # An explicit path lets Spark overwrite orphaned files that an interrupted run left without a catalog entry.
    path = posixpath.join(spark.catalog.getDatabase(quoted(database)).locationUri, name)
    qualified_name = f"{quoted(database)}.{quoted(name)}"
    df.write.saveAsTable(
        qualified_name,
        format="parquet",
        mode="overwrite",
        path=path,
        compression="zstd",
    )
    return spark.table(qualified_name)
