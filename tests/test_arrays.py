"""Test the array expressions on every small array length."""

from pyspark.sql.functions import col

from matchlake.functions.arrays import count_below
from tests.support import collect_dicts


def test_count_below(spark):
    cases_df = spark.range(35).selectExpr(
        "transform(slice(sequence(0, 34), 1, int(id)), n -> n DIV 2) AS ascending",
        "explode(sequence(-1, 18)) AS bound",
    )
    for row in collect_dicts(
        cases_df.withColumn("n", count_below(col("ascending"), col("bound")))
    ):
        assert row["n"] == sum(value < row["bound"] for value in row["ascending"])
