"""Manual maintenance jobs: activating or deactivating IDs and clustering tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matchlake.sources.registry import REGISTRY_KEY
from matchlake.sources.warehouse import Merge, Warehouse


def switch_leagues(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    ids: Sequence[int],
    off: bool = False,
) -> DataFrame:
    """Enable or disable team list extraction for the given leagues. Returns the updated rows."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    leagues_df = warehouse.read("league_stag").filter(col("leagueid").isin(list(ids)))
    updated_df = leagues_df.withColumn("is_etl_active", lit(not off))
    warehouse.commit("switch_leagues", {"league_stag": Merge(updated_df, ["leagueid"])})
    return updated_df


def switch_ids(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    kind: str,
    ids: Sequence[int],
    off: bool = False,
) -> DataFrame:
    """Activate or deactivate registered IDs across all sources. Returns the updated rows.

    ``kind`` is the registry's ``object`` value: 'leagues', 'leagues-team', 'player' or 'match'.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    is_selected = (col("object") == kind) & col("id_column_value").isin(list(ids))
    updated_df = (
        warehouse.read("id_registry")
        .filter(is_selected)
        .withColumn("is_active", lit(not off))
    )
    warehouse.commit("switch_ids", {"id_registry": Merge(updated_df, REGISTRY_KEY)})
    return updated_df


def cluster_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    table: str,
    by: Sequence[str],
) -> DataFrame:
    """Rewrite a table as evenly sized files, range-partitioned and sorted on the ``by`` columns.

    Clustering a table by its key reduces the number of files a merge rewrites. Clustering the
    snapshot store by ``path`` lets a load skip the files of other folders.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    clustered_df = (
        warehouse.read(table).repartitionByRange(*by).sortWithinPartitions(*by)
    )
    return warehouse.save(table, clustered_df)
