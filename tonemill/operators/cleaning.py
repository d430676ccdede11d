"""Metrics for the effect of each text cleaning step on a corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    length,
    lit,
    struct,
)

from tonemill.functions.text import CLEANING_STEPS, coerce_text


def measure_cleaning_effects(reviews: DataFrame) -> DataFrame:
    """Count the reviews changed, reviews emptied and characters removed by each cleaning step in a single pass."""
    stages_df = reviews.select(coerce_text("review_text").alias("stage0"))
    step_metrics = []
    for step_no, step in enumerate(CLEANING_STEPS, 1):
        before = col(f"stage{step_no - 1}")
        after = col(f"stage{step_no}")
        stages_df = stages_df.withColumn(f"stage{step_no}", step(before))
        step_metrics.append(
            struct(
                lit(step_no).alias("step_no"),
                lit(step.__name__).alias("step"),
                count_if(after != before).alias("changed_reviews"),
                count_if((after == "") & (before != "")).alias("emptied_reviews"),
                coalesce(F.sum(length(before) - length(after)), lit(0)).alias(
                    "removed_characters"
                ),
            )
        )
    return stages_df.agg(array(*step_metrics).alias("effects")).select(
        inline("effects")
    )
