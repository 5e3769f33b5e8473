"""The product catalog over time.

Products are sent once as a whole and again, in part, on later days. Each sending
is a version of the products it holds; a product that a sending leaves out is
unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.money import MONEY
from shelfwise.functions.rows import utc_date
from shelfwise.operators.cleaning import tidy_label
from shelfwise.operators.dedup import ascending_nulls_last, keep_fullest_per_key
from shelfwise.plans.bronze import product_values

VALUES = ["product_name", "category", "price"]


def catalog_versions(raw_products: DataFrame, raw_resends: DataFrame) -> DataFrame:
    """Every product of every sending, typed and cleaned: sent_at is NULL for the
    first catalog. Of several rows of a sending the fullest counts, then the
    cheapest, then the first by name and category."""
    first = raw_products.select(*product_values(), F.lit(None).cast("timestamp").alias("sent_at"))
    later = raw_resends.select(*product_values(), F.col("sent_at").cast("timestamp"))
    sent = first.union(later).filter(F.col("product_id").isNotNull())
    one = keep_fullest_per_key(sent, ["product_id", "sent_at"], VALUES,
                               ascending_nulls_last(["price", "product_name", "category"]))
    return tidy_label(one, "category").select("product_id", *VALUES, "sent_at")


def product_history(versions: DataFrame) -> DataFrame:
    """Each product's name, category and price with the period in which they
    held. Successive versions with equal values are one period; a value that
    returns later begins a new one."""
    by_time = Window.partitionBy("product_id").orderBy(F.col("sent_at").asc_nulls_first())
    values = F.struct(*VALUES)
    begins = versions.withColumn("same", values.eqNullSafe(F.lag(values).over(by_time))).filter("not same")
    following = F.lead("sent_at").over(by_time)
    return begins.select("product_id", *VALUES, F.col("sent_at").alias("valid_from"), following.alias("valid_to"),
                         following.isNull().alias("is_current"))


def current_catalog_rows(raw_products: DataFrame, raw_resends: DataFrame) -> DataFrame:
    """The catalog as raw rows: for each product the rows of its latest resend,
    or those of the first catalog if it was never sent again."""
    columns = raw_products.columns
    key = product_values()[0].alias("key")
    resends = raw_resends.withColumn("key", key).withColumn(
        "latest", F.max("sent_at").over(Window.partitionBy("key")))
    resent = resends.filter(F.col("sent_at") == F.col("latest"))
    untouched = raw_products.withColumn("key", key).join(resends.select("key").distinct(), "key", "left_anti")
    return untouched.select(*columns).unionByName(resent.select(*columns))


def effective_day() -> Column:
    """The first day on which a price of the history holds: the day after it was
    sent, or the first of all days for the first catalog."""
    return F.coalesce(F.date_add(utc_date("valid_from"), 1), F.lit("0001-01-01").cast("date"))


def sales_priced_as_of_day(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Each sale line beside the catalog price in force on its day.

    A price takes effect on the day after it was sent. A line is ``current`` at
    that price, ``outdated`` at one that the product had before it, ``other`` at
    any other; it is ``unpriced`` when no price, or a negative one, was in force.
    A product's few periods travel with it as one sorted list, so each line meets
    one row of the catalog.
    """
    periods = history.groupBy("product_id").agg(F.array_sort(F.collect_list(
        F.struct(effective_day().alias("effective"), "valid_from", "price"))).alias("periods"))
    begun = F.size(F.filter("periods", lambda p: p.effective <= F.col("transaction_date")))
    lines = transactions.join(periods, "product_id").withColumn("begun", begun)
    now = F.get("periods", F.col("begun") - 1)
    earlier = F.slice("periods", F.lit(1), F.greatest(F.col("begun") - 1, F.lit(0)))
    priced = lines.withColumn("catalog_price", F.when(now.price >= 0, now.price))
    charged = F.col("unit_price")
    status = (F.when(F.col("catalog_price").isNull(), "unpriced").when(charged == F.col("catalog_price"), "current")
              .when(F.exists(earlier, lambda p: p.price == charged), "outdated").otherwise("other"))
    return priced.select(
        "transaction_id", "store_id", "product_id", "transaction_date", "quantity", "unit_price", "catalog_price",
        now.valid_from.alias("version_from"), status.alias("price_status"),
        (F.col("quantity") * (F.col("catalog_price") - charged)).try_cast(MONEY).alias("revenue_gap"))


def price_runs(history: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """product_id, start_date and price of every longest run of days, from the first
    to the last, on which a product kept its price. NULL is a price of its own, and
    of several versions that take effect on one day the latest counts."""
    begins = (history.withColumn("start_date", F.greatest(effective_day(), first_day))
              .filter(F.col("start_date") <= last_day).groupBy("product_id", "start_date")
              .agg(F.max(F.struct("valid_from", "price")).alias("latest"))
              .select("product_id", "start_date", "latest.price"))
    price, by_day = F.struct("price"), Window.partitionBy("product_id").orderBy("start_date")
    return begins.withColumn("same", price.eqNullSafe(F.lag(price).over(by_day))).filter("not same").drop("same")


def sales_response_to_price(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Units sold per day in each period of unchanged catalog price, with the change
    of price and of sales against the product's period before.

    Sales are first summed by product and day and checkpointed, so that finding the
    first and last day does not read the lines again. These days and the begins of the
    periods are then read in one order per product, so no line meets a period that
    it does not belong to, and a product that makes up much of all sales is only as
    many rows as there are days. Without dated lines there are no periods.
    """
    daily = (transactions.filter(F.col("transaction_date").isNotNull())
             .groupBy("product_id", F.col("transaction_date").alias("day")).agg(F.sum("quantity").alias("units"))
             .checkpoint())
    first_day, last_day = (daily.agg(edge("day")).scalar() for edge in (F.min, F.max))
    runs = price_runs(history, first_day, last_day).withColumn("day", F.col("start_date"))
    so_far = Window.partitionBy("product_id").orderBy("day")
    sold = (runs.unionByName(daily, allowMissingColumns=True)
            .withColumn("start_date", F.last("start_date", ignorenulls=True).over(so_far))
            .filter(F.col("start_date").isNotNull()).groupBy("product_id", "start_date")
            .agg(F.max("price").alias("price"), F.coalesce(F.sum("units"), F.lit(0)).alias("units")))
    by_day = Window.partitionBy("product_id").orderBy("start_date")
    following = F.lead("start_date").over(by_day)
    periods = (sold.withColumn("end_date", F.coalesce(F.date_sub(following, 1), last_day))
               .withColumn("days", F.date_diff("end_date", "start_date") + 1)
               .withColumn("units_per_day", F.col("units") / F.col("days")))
    price, rate = F.col("price").cast("double"), F.col("units_per_day")
    price_before, rate_before = F.lag(price).over(by_day), F.lag(rate).over(by_day)
    return periods.select(
        "product_id", "start_date", "end_date", "days", "price", "units", "units_per_day",
        F.when((price > 0) & (price_before > 0), price / price_before - 1).alias("price_change"),
        F.when(rate_before > 0, rate / rate_before - 1).alias("units_change"))
