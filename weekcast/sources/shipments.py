"""Shipment records as an alternative source of demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.columns import CATEGORY, DAY, N_LINES, PRODUCT, QUANTITY
from weekcast.sources.sizing import repartition_by_keys


def aggregate_daily_shipments(lineitem_df: DataFrame, part_df: DataFrame) -> DataFrame:
    """Aggregate shipped line items to the daily demand schema, without the warehouse column.

    Parts map to products and part types to categories. Quantities are truncated to integers; items without a part,
    type, date or valid quantity are dropped. Aggregating before the join avoids skew from frequently shipped parts.
    """
    quantity = F.col("l_quantity")
    items_df = lineitem_df.select(
        F.col("l_partkey").alias(PRODUCT),
        F.to_date("l_shipdate").alias(DAY),
        F.when(quantity < 2.0**63, quantity.try_cast("long")).alias(QUANTITY),
    )
    daily_df = (
        items_df.dropna()
        .groupBy(PRODUCT, DAY)
        .agg(F.sum(QUANTITY).alias(QUANTITY), F.count("*").alias(N_LINES))
    )
    categories_df = part_df.select(
        F.col("p_partkey").alias(PRODUCT), F.col("p_type").alias(CATEGORY)
    )
    return repartition_by_keys(daily_df, PRODUCT).join(
        categories_df.filter(F.col(CATEGORY) != ""), PRODUCT
    )
