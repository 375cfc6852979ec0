"""Sales figures: turnover by hour, the buyer and the channel of each order, and
what happens to each product in a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.json import integer_text, is_object, member, text, with_parsed_object
from tidepool.functions.time import day_text
from tidepool.operators import cdc
from tidepool.operators.dau import ARRIVAL_ORDER, first_per_key
from tidepool.operators.dims import SOURCE_UTC_OFFSET, USER_CHANGE_TYPES, USER_TABLE, local_text_to_instant
from tidepool.operators.funnel import PAYMENT_TABLE
from tidepool.operators.joins import as_of, moment, with_last_version
from tidepool.operators.logs import event_members, with_log
from tidepool.operators.orders import (DETAIL_TABLE, MAXWELL_INSERTS, MONEY, ORDER_TABLE,
                                       first_inserts)

HOURS = [f"{hour:02d}" for hour in range(24)]


def _integer(name: str) -> Column:
    return text(F.col("row"), f"$.{name}").try_cast("bigint").alias(name)


def _money(column: Column) -> Column:
    return F.coalesce(column, F.lit(0)).cast(MONEY)


def placed_orders(messages: DataFrame) -> DataFrame:
    """``id, user_id, create_time`` of every order, ``at`` its epoch second, and
    ``user`` its buyer in digits."""
    orders = first_inserts(messages, ORDER_TABLE, [
        _integer("id"), _integer("user_id"), text(F.col("row"), "$.create_time").alias("create_time")])
    return orders.withColumns({"at": F.unix_seconds(local_text_to_instant(F.col("create_time"))),
                               "user": F.col("user_id").cast("string")})


def hourly_turnover(records: DataFrame) -> DataFrame:
    """Orders and their amount for each hour of every day with an order, the day's
    amount so far, and that of the day before at the same hour."""
    row = F.col("row")
    orders = first_inserts(cdc.parse_maxwell(records), ORDER_TABLE, [
        _integer("id"), text(row, "$.create_time").alias("create_time"),
        text(row, "$.final_total_amount").try_cast(MONEY).alias("amount")]).where("create_time is not null")
    by_hour = orders.groupBy(F.substring("create_time", 1, 10).alias("create_date"),
                             F.substring("create_time", 12, 2).alias("_hour")).agg(
        F.count("*").alias("orders"), _money(F.sum("amount")).alias("amount"))
    days = by_hour.groupBy("create_date").agg(F.map_from_entries(F.collect_list(
        F.struct("_hour", F.struct("orders", "amount")))).alias("_hours"))
    whole = days.select("create_date", "_hours", F.explode(F.array(*map(F.lit, HOURS))).alias("create_hour"))
    found = F.try_element_at("_hours", F.col("create_hour"))
    so_far = Window.partitionBy("create_date").orderBy("create_hour")
    filled = (whole.select("create_date", "create_hour", F.coalesce(found["orders"], F.lit(0)).alias("orders"),
                           _money(found["amount"]).alias("amount"))
              .withColumn("amount_so_far", F.sum("amount").over(so_far).cast(MONEY)))
    same_hour = Window.partitionBy("create_hour").orderBy("create_date")
    day = F.col("create_date").try_cast("date")
    follows = F.lag(day).over(same_hour) == F.date_sub(day, 1)
    return filled.withColumn("amount_so_far_day_before",
                             _money(F.when(follows, F.lag("amount_so_far").over(same_hour))))


def orders_with_user_then(records: DataFrame, user_dim: DataFrame) -> DataFrame:
    """Each order with its buyer's level and gender as they were at that time.

    A user's first version is the row of ``user_dim``; each change of the user
    holds from its second on. A deleted user has neither. Orders and changes come
    from one parse of the messages.
    """
    row, is_user = F.col("row"), F.col("table") == USER_TABLE
    order, attributes = ["xid", "partition", "offset"], ["user_level", "gender"]
    rows = cdc.maxwell_rows(cdc.parse_maxwell(records)).where(
        (is_user & F.col("type").isin(*USER_CHANGE_TYPES) & F.col("ts").isNotNull())
        | ((F.col("table") == ORDER_TABLE) & F.col("type").isin(*MAXWELL_INSERTS)))
    buyer = F.when(is_user, text(row, "$.id")).otherwise(text(row, "$.user_id")).try_cast("bigint")
    # An order counts by its first insert, a change by its place in the topic.
    place = F.concat_ws(" ", "partition", "offset")
    found = first_per_key(
        rows.select(*ARRIVAL_ORDER, "table", _integer("id"), buyer.alias("user_id"), "ts", "xid",
                    text(row, "$.create_time").alias("create_time"),
                    # A deleted user's version has no attributes.
                    *[F.when(F.col("type") != "delete", text(row, f"$.{a}")).alias(a) for a in attributes])
        .withColumn("_of", F.when(is_user, place).otherwise(F.col("id").cast("string"))).where("_of is not null"),
        ["table", "_of"], ARRIVAL_ORDER, ["id", "user_id", "ts", "xid", "create_time", *attributes], ARRIVAL_ORDER)
    placed_at = F.unix_seconds(local_text_to_instant(F.col("create_time")))
    columns = ["id", "user_id", "create_time"]
    moments = (found.withColumns({"user": F.col("user_id").cast("string"),
                                  "at": F.when(is_user, F.col("ts")).otherwise(placed_at)})
               .select(*moment("user", "id"), F.when(is_user, F.struct(*order, *attributes)).alias("_version"),
                       F.when(~is_user, F.struct(*columns)).alias("_row")))
    oldest = user_dim.select(F.concat(F.lit("key "), F.col("id").cast("string")).alias("_key"),
                             F.lit(-(1 << 62)).cast("long").alias("_at"),
                             F.struct(F.lit(None).cast("long").alias("xid"), F.lit(None).cast("int").alias("partition"),
                                      F.lit(None).cast("long").alias("offset"),
                                      F.col("user_level").cast("string").alias("user_level"), "gender").alias("_version"))
    return with_last_version(moments.unionByName(oldest, allowMissingColumns=True), columns, attributes)


def orders_with_channel(records: DataFrame, logs: DataFrame) -> DataFrame:
    """Each order with the device, channel, version and area of the last app log of
    its buyer before it, launches and other logs alike."""
    log, attributes = F.col("_log"), ["mid", "ch", "vc", "ar"]
    order = ["ts", "timestamp", "offset", "partition"]
    seen = (with_log(logs).where(is_object(member(log, "$.common")))
            .select(text(log, "$.common.uid").alias("user"), integer_text(log, "$.ts").alias("ts"),
                    "timestamp", "offset", "partition",
                    *[text(log, f"$.common.{a}").alias(a) for a in attributes])
            .where("ts is not null")
            # Orders are placed at full seconds: a log counts from the next one on.
            .withColumn("at", F.expr("ts div 1000") + F.expr("cast(ts % 1000 > 0 as int)")))
    found = as_of(placed_orders(cdc.parse_maxwell(records)), seen.withColumn("log_ts", F.col("ts")), "user", "id",
                  order, ["log_ts", *attributes])
    return found.select("id", "user_id", "log_ts", *attributes)


SEEN = ["displays", "views", "cart_adds", "favor_adds"]
SOLD = {"units": "bigint", "amount": MONEY, "paid_amount": MONEY}


def product_actions(logs: DataFrame, tz: str = SOURCE_UTC_OFFSET) -> DataFrame:
    """``dt, sku_id`` and a 1 in the figure that each row of the event logs counts
    for. Logs of equal text count once; two hashes stand for the text."""
    named = logs.withColumns({"partition": F.hash("value"), "offset": F.xxhash64("value")})
    body, found, kind, item = F.col("body"), F.col("_found"), F.col("kind"), text(F.col("body"), "$.item")
    # A one-element explode: values that are used several times are computed once.
    rows = (event_members(named).where(text(body, "$.item_type") == "sku_id")
            .select("partition", "offset", "kind", "pos", "page_id", F.explode(F.array(F.struct(
                F.col("ts"), F.when(item.rlike(r"\A-?[0-9]+\z"), item.try_cast("bigint")).alias("sku_id"),
                text(body, "$.action_id").alias("action")))).alias("_found")))
    figures = {"displays": kind == "display", "views": (kind == "page") & (F.col("page_id") == "good_detail"),
               "cart_adds": (kind == "action") & (found["action"] == "cart_add"),
               "favor_adds": (kind == "action") & (found["action"] == "favor_add")}
    return (rows.select("partition", "offset", "kind", "pos", day_text(found["ts"], tz).alias("dt"), "_found.sku_id",
                        *[F.coalesce(f.cast("bigint"), F.lit(0)).alias(name) for name, f in figures.items()])
            .where("dt is not null and sku_id is not null").distinct()
            .where(" + ".join(SEEN) + " > 0").select("dt", "sku_id", *SEEN))


def product_sales(records: DataFrame) -> DataFrame:
    """``dt, sku_id, units, amount, paid_amount`` of every current order line. A
    line is paid if its order has a current payment."""
    rows = with_parsed_object(cdc.maxwell_snapshot(records).where(F.col("table").isin(DETAIL_TABLE, PAYMENT_TABLE)),
                              "row_json", "row")
    # Lines without an order are spread by their own id.
    order = F.coalesce(text(F.col("row"), "$.order_id").try_cast("bigint").cast("string"),
                       F.concat(F.lit("line "), "id"))
    is_payment = F.col("table") == PAYMENT_TABLE
    price = text(F.col("row"), "$.order_price").try_cast(MONEY)
    lines = (rows.select(order.alias("_order"), is_payment.alias("_payment"), _integer("sku_id"), _integer("sku_num"),
                         price.alias("_price"), F.substring(text(F.col("row"), "$.create_time"), 1, 10).alias("dt"))
             .withColumn("_paid", F.max("_payment").over(Window.partitionBy("_order")))
             .where("not _payment and sku_id is not null and dt is not null"))
    amount = _money(F.try_multiply("_price", F.col("sku_num")))
    return lines.select("dt", "sku_id", F.coalesce("sku_num", F.lit(0)).alias("units"), amount.alias("amount"),
                        F.when(F.col("_paid"), amount).otherwise(_money(F.lit(0))).alias("paid_amount"))


def product_days(logs: DataFrame, records: DataFrame) -> DataFrame:
    """What happened to each product on each day, from the app and from sales."""
    both = product_actions(logs).unionByName(product_sales(records), allowMissingColumns=True)
    total = lambda name, kind: F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)
    return both.groupBy("dt", "sku_id").agg(*[total(name, "bigint") for name in SEEN],
                                            *[total(name, kind) for name, kind in SOLD.items()])
