"""Word frequency reports for match chat."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

from matchlake import schemas
from matchlake.functions.binding import with_computed_column
from matchlake.functions.json_values import (
    as_type_or_null,
    parse_object_array,
    parse_object,
)
from matchlake.operators.ranking import top_n_per_key
from matchlake.sources.warehouse import Warehouse

# A word is a run of Unicode letters and decimal digits.
_WORD = r"[\p{L}\p{Nd}]+"


def _words(line: Column) -> Column:
    return transform(regexp_extract_all(line["key"], lit(_WORD), 0), lower)


def chat_word_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count occurrences, messages and matches for each lowercased word in typed chat."""
    matches = (
        Warehouse(spark, input_dir).read("match_league_stag").filter("chat IS NOT NULL")
    )
    chat_lines = F.filter(
        parse_object_array(
            col("chat"), schemas.select_fields(schemas.CHAT_LINE, "type", "key")
        ),
        lambda line: (line["type"] == "chat") & line["key"].isNotNull(),
    )
    # Deduplicate words within each match row so plain counts can replace distinct counts.
    return (
        with_computed_column(matches, "lines", transform(chat_lines, _words))
        .selectExpr("""stack(3,
            'uses', flatten(lines),
            'messages', flatten(transform(lines, line -> array_distinct(line))),
            'matches', array_distinct(flatten(lines))
        ) AS (measure, words)""")
        .selectExpr("measure", "explode(words) AS word")
        .groupBy("word")
        .agg(
            *(
                expr(f"count_if(measure = '{m}') AS {m}")
                for m in ["uses", "messages", "matches"]
            )
        )
    )


def league_word_clouds(
    spark: SparkSession, input_dir: str, *, places: int = 10
) -> DataFrame:
    """Return each league's most frequent words, aggregated from its per-match word counts."""
    word_counts = (
        Warehouse(spark, input_dir)
        .read("match_details_stag")
        .filter("all_word_counts IS NOT NULL")
        .select(
            "leagueid",
            explode(parse_object(col("all_word_counts"))).alias("word", "value"),
        )
        .select("leagueid", "word", as_type_or_null(col("value"), "int").alias("uses"))
        .filter("uses > 0")
        .groupBy("leagueid", "word")
        .agg(F.sum("uses").alias("uses"), count("*").alias("matches"))
    )
    top_words = top_n_per_key(word_counts, ["leagueid"], [desc("uses"), "word"], places)
    return top_words.select("leagueid", "place", "word", "uses", "matches")
