"""Feature drift between a model's training data and the data to be scored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, when

from nightledger.scaling import materialize


def compute_category_drift(
    train_df: DataFrame, scoring_df: DataFrame, categorical_cols: Sequence[str]
) -> DataFrame:
    """Compare the distribution of each categorical feature between the training and scoring data.

    Returns:
        One row per feature with ``n_unseen_levels``, the number of levels absent from training, for which a model
        has learnt nothing; ``unseen_share`` and ``null_share``, the fractions of scoring rows with an unseen or
        null level; and ``shift``, the total variation distance between the distributions, with null as a level.
    """
    combined_df = train_df.select(*categorical_cols, lit(0).alias("is_later")).union(
        scoring_df.select(*categorical_cols, lit(1))
    )
    counts_df = materialize(combined_df.groupBy(*categorical_cols, "is_later").count())
    row_counts = dict(counts_df.groupBy("is_later").sum("count").collect())

    def row_share(is_later: int) -> Column:
        n_rows = F.sum(when(col("is_later") == is_later, col("count")).otherwise(0))
        return n_rows / row_counts.get(is_later, 1)

    is_unseen = isnotnull("level") & (col("train_share") == 0)
    return (
        counts_df.withColumns(
            {name: col(name).cast("string") for name in categorical_cols}
        )
        .unpivot(["is_later", "count"], list(categorical_cols), "feature", "level")
        .groupBy("feature", "level")
        .agg(row_share(0).alias("train_share"), row_share(1).alias("later_share"))
        .groupBy("feature")
        .agg(
            count_if(is_unseen).alias("n_unseen_levels"),
            F.sum(when(is_unseen, col("later_share")).otherwise(0)).alias(
                "unseen_share"
            ),
            F.sum(when(isnull("level"), col("later_share")).otherwise(0)).alias(
                "null_share"
            ),
            (F.sum(F.abs(col("later_share") - col("train_share"))) / 2).alias("shift"),
        )
    )
