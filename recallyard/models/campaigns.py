"""Recall campaigns. The table is small, so Spark broadcasts it when under the broadcast threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from recallyard.operators.joins import join_dimension


def filter_active(campaigns_df: DataFrame) -> DataFrame:
    """Return the active campaigns."""
    return campaigns_df.filter(col("campaign_status") == "ACTIVE")


def with_campaign_key(
    df: DataFrame, campaigns_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Look up `campaign_key` by `campaign_id`, regardless of status. Reused ids get the latest key."""
    keys_df = campaigns_df.groupBy("campaign_id").agg(
        F.max("campaign_key").alias("campaign_key")
    )
    return join_dimension(df, keys_df, ["campaign_id"], how)


def filter_by_campaigns(df: DataFrame, campaigns_df: DataFrame) -> DataFrame:
    """Return the rows whose `campaign_id` exists in `campaigns_df`."""
    return df.join(campaigns_df, "campaign_id", "left_semi")
