"""Gold: business aggregates and the star schema over Silver transactions.

Money is summed exactly: each amount is rounded to cents as a decimal before
summing, so totals never carry binary floating-point error. Stores are few and are
broadcast; products and shoppers grow with the data and are joined by the planner's own choice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakestrata.functions.keys import UNKNOWN_KEY, date_key, surrogate_key
from lakestrata.functions.text import strip
from lakestrata.session import stored

CENTS = "decimal(12,2)"


def cents(c: F.Column) -> F.Column:
    """An amount rounded to cents as an exact decimal."""
    return F.round(c, 2).cast(CENTS)


def _event_date() -> F.Column:
    return F.to_date("event_time").alias("event_date")


def daily_metrics(silver: DataFrame) -> DataFrame:
    """Per UTC event date: revenue, transactions, distinct shoppers, average amount."""
    daily = silver.groupBy(_event_date()).agg(
        F.sum(cents(F.col("amount"))).alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("shoppers"),
        F.count("amount").alias("_amounts"),
    )
    return daily.select("event_date", "revenue", "transactions", "shoppers",
                        F.when(F.col("_amounts") > 0, F.col("revenue").cast("double") / F.col("_amounts"))
                        .alias("avg_amount"))


def store_daily_metrics(silver: DataFrame, stores: DataFrame) -> DataFrame:
    """Per (UTC event date, store): revenue, transactions and shoppers, with the
    store's region and channel."""
    per_store = silver.groupBy(_event_date(), "store_id").agg(
        F.sum(cents(F.col("amount"))).alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("shoppers"),
    )
    dim = F.broadcast(stores.select("store_id", "region", "channel"))
    return per_store.join(dim, "store_id", "left").select(
        "event_date", "store_id", "region", "channel", "revenue", "transactions", "shoppers")


def shopper_lifetime(silver: DataFrame) -> DataFrame:
    """Per shopper (unknown shoppers included): first and last purchase, transactions,
    refunds, net spend and distinct stores."""
    return silver.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("event_time").alias("first_purchase"),
        F.max("event_time").alias("last_purchase"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("amount") < 0).alias("refunds"),
        F.sum(cents(F.col("amount"))).alias("net_spend"),
        F.count_distinct("store_id").alias("stores"),
    )


def segment_revenue_as_of(silver: DataFrame, versions: DataFrame) -> DataFrame:
    """Monthly revenue by the segment that each shopper had when they bought.

    ``versions`` is the history of shoppers with validity intervals. Purchases by unknown shoppers, or
    outside all versions of theirs, have the segment null.
    """
    sales = silver.select("event_id", "event_time", "amount", "customer_id")
    valid = versions.select("shopper_id", "version", "valid_from", "valid_to", F.lower(strip(F.col("segment"))).alias("segment"))
    at_purchase = ((F.col("customer_id") == F.col("shopper_id")) & (F.col("valid_from") <= F.col("event_time"))
                   & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("event_time"))))
    dated = (sales.join(valid, at_purchase, "left").groupBy(*sales.columns)
             .agg(F.max(F.struct("version", "segment"))["segment"].alias("segment")))
    return dated.groupBy(F.to_date(F.trunc("event_time", "month")).alias("month"), "segment").agg(
        F.sum(cents(F.col("amount"))).alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("shoppers"))


def top_products_daily(silver: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest net revenue per day (ties: smaller id first).
    The ranking window runs over per-day product totals, bounded by the catalogue."""
    per_product = (silver.where(F.col("product_id").isNotNull())
                   .groupBy(_event_date(), "product_id").agg(
                       F.sum(cents(F.col("amount"))).alias("revenue"),
                       F.count(F.lit(1)).alias("transactions"))
                   .where(F.col("revenue").isNotNull()))
    w = Window.partitionBy("event_date").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return (per_product.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("event_date", "rank", "product_id", "revenue", "transactions"))


def also_bought(silver: DataFrame, shoppers: DataFrame, k: int = 5, fewest: int = 2) -> DataFrame:
    """Per product the ``k`` products most strongly bought by the same shoppers.

    ``affinity`` is the square of their common buyers by the product of their buyers; pairs with less than ``fewest`` common
    buyers don't count. Guest accounts, which many people share, are left out. Each shopper counts once per
    product, so a pair's rows are bounded by shoppers, and the ranking window by the catalogue.
    """
    guests = shoppers.where(F.lower(strip(F.col("segment"))) == "guest").select(F.col("shopper_id").alias("customer_id"))
    bought = stored(silver.where("customer_id is not null and product_id is not null").select("customer_id", "product_id").distinct()
                    .join(guests, "customer_id", "left_anti"), "bought-products")
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    other = bought.withColumnRenamed("product_id", "companion_id")
    common = (bought.join(other, "customer_id").where("product_id < companion_id").groupBy("product_id", "companion_id")
              .agg(F.count("*").alias("common_buyers")).where(F.col("common_buyers") >= fewest))
    both = common.union(common.select("companion_id", "product_id", "common_buyers"))
    square = F.col("common_buyers") * F.col("common_buyers")
    # Within one product its own buyers don't change the order; without them, unequal fractions stay unequal as doubles.
    strongest = Window.partitionBy("product_id").orderBy((square / F.col("companion_buyers")).desc(), "companion_id")
    return (both.join(buyers.withColumnsRenamed({"product_id": "companion_id", "buyers": "companion_buyers"}), "companion_id")
            .withColumn("rank", F.row_number().over(strongest).cast("int")).where(F.col("rank") <= k).join(buyers, "product_id")
            .select("product_id", "rank", "companion_id", "common_buyers", (square / (F.col("buyers") * F.col("companion_buyers"))).alias("affinity")))


def category_region_revenue(silver: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue by store region and product category with subtotals per
    (month, region) and per month; ``level`` tells subtotals from null groups. Transactions are
    summed per store and product first, so that joins and subtotals only meet those sums."""
    sold = silver.groupBy(F.trunc("event_time", "month").alias("month"), "store_id", "product_id").agg(
        F.sum(cents(F.col("amount"))).alias("revenue"), F.count(F.lit(1)).alias("transactions"))
    sums = [F.sum("revenue").cast("decimal(22,2)").alias("revenue"), F.sum("transactions").alias("transactions")]
    groups = (sold.join(F.broadcast(stores.select("store_id", "region")), "store_id", "left")
              .join(products.select("product_id", "category"), "product_id", "left")
              .groupBy("month", "region", "category").agg(*sums))
    rolled = groups.rollup("month", "region", "category").agg(*sums, F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "month_region_category").when(F.col("_gid") == 1, "month_region")
             .when(F.col("_gid") == 3, "month"))
    return (rolled.withColumn("level", level).where(F.col("level").isNotNull())
            .select("level", "month", "region", "category", "revenue", "transactions"))


def _with_unknown(dim: DataFrame, key_col: str) -> DataFrame:
    spark = dim.sparkSession
    unknown = spark.createDataFrame([(UNKNOWN_KEY,)], f"{key_col} string")
    return dim.unionByName(unknown, allowMissingColumns=True)


def dim_store(stores: DataFrame, as_of: str | dt.date = "2024-04-01") -> DataFrame:
    as_of_d = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    d = stores.select(surrogate_key(F.col("store_id")).alias("store_key"), "store_id", "store_code", "store_name",
                      "region", "country_code", "timezone", "channel",
                      (F.col("closed_on").isNull() | (F.col("closed_on") > F.lit(as_of_d))).alias("is_open"))
    return _with_unknown(d, "store_key")


def dim_product(products: DataFrame) -> DataFrame:
    d = products.select(surrogate_key(F.col("product_id")).alias("product_key"), "product_id", "sku", "title",
                        "category", "unit_price", "is_active")
    return _with_unknown(d, "product_key")


def dim_shopper(silver_shoppers: DataFrame) -> DataFrame:
    d = silver_shoppers.select(surrogate_key(F.col("shopper_id")).alias("shopper_key"), "shopper_id", "full_name",
                               "email", "country_code", "segment", "is_active")
    return _with_unknown(d, "shopper_key")


def _key_lookup(fact: DataFrame, dim_keys: DataFrame, fact_col: str, dim_col: str, out: str,
                broadcast: bool) -> DataFrame:
    keys = dim_keys.select(F.col(dim_col).alias(f"_{out}")).where(F.col(f"_{out}").isNotNull()).distinct()
    keys = F.broadcast(keys) if broadcast else keys
    joined = fact.join(keys, fact[fact_col] == keys[f"_{out}"], "left")
    return joined.withColumn(out, F.when(F.col(f"_{out}").isNotNull(), surrogate_key(F.col(fact_col)))
                             .otherwise(F.lit(UNKNOWN_KEY))).drop(f"_{out}")


def star_fact(silver: DataFrame, silver_shoppers: DataFrame, stores: DataFrame, products: DataFrame,
              keep: Sequence[str] = ()) -> DataFrame:
    """One fact row per Silver transaction with surrogate keys; a key missing from
    its dimension (or null) points at the unknown member. ``keep`` names natural keys to carry along."""
    f = silver.select("event_id", "event_time", "customer_id", "store_id", "product_id", "amount", "quantity")
    f = _key_lookup(f, silver_shoppers, "customer_id", "shopper_id", "shopper_key", broadcast=False)
    f = _key_lookup(f, stores, "store_id", "store_id", "store_key", broadcast=True)
    f = _key_lookup(f, products, "product_id", "product_id", "product_key", broadcast=False)
    return f.select("event_id", date_key(F.col("event_time")).alias("date_key"), "shopper_key", "store_key",
                    "product_key", cents(F.col("amount")).alias("amount"), "quantity", *keep)
