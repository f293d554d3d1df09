"""Enrich sales with shipping destination, retail calendar and shopping event features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from stitchcast.functions import dates
from stitchcast.functions.expressions import exprs, flag, over
from stitchcast.partitioning import prevent_broadcast
from stitchcast.settings import SHOP, SHOP_DAY


def with_retail_calendar(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """Add an international flag, calendar fields and the weeks since the shop's first sale.

    Shop attributes are joined on shop and day. This avoids skew from large shops, and sales already
    partitioned by shop and day are not reshuffled.
    """
    shop_days = (
        sales.select(*SHOP_DAY)
        .distinct()
        .selectExpr("*", f"min(sale_day) {over(SHOP)} AS opened")
        .join(shops.selectExpr("shop_id", "home_country"), "shop_id", "left")
    )
    joined = sales.join(prevent_broadcast(shop_days), list(SHOP_DAY), "left")
    return joined.selectExpr(
        *sales.columns,
        f"{flag('ship_country != home_country')} AS is_international",
        f"{dates.year_week('sale_day')} AS year_week",
        "day(sale_day) AS day_of_month",
        "weekday(sale_day) AS weekday",
        f"{dates.season('sale_day')} AS season",
        f"{dates.is_weekend('sale_day')} AS is_weekend",
        f"{dates.is_payday('sale_day')} AS is_payday",
        f"{dates.is_month_start('sale_day')} AS is_month_start",
        f"{dates.is_resolution('sale_day')} AS is_resolution",
        "CAST(datediff(sale_day, opened) div 7 AS INT) AS weeks_since_start",
    )


def with_nearby_event(
    sales: DataFrame, events: DataFrame, window_days: int = 7
) -> DataFrame:
    """Label each sale with the earliest event at most ``window_days`` before or after it.

    Event date ranges are exploded and reduced to at most one row per day before the join. This
    bounds the broadcast size and avoids shuffling or duplicating sales.
    """
    events_by_day = (
        events.selectExpr(
            "*", f"explode(sequence({-window_days}, {window_days})) AS shift"
        )
        .selectExpr("*", "date_add(event_day, shift) AS sale_day")
        .groupBy("sale_day")
        .agg(*exprs("min(struct(event_day, event_name)) AS event"))
    )
    return sales.join(broadcast(events_by_day), "sale_day", "left").selectExpr(
        *sales.columns,
        "coalesce(event.event_name, 'none') AS event_name",
        "event.event_day AS event_day",
        f"{flag('event IS NOT NULL')} AS has_event",
    )


def with_event_weeks(panel: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``has_event`` to flag weeks containing an event. Broadcasts at most one row per week."""
    event_weeks = events.selectExpr(
        f"{dates.week_start('event_day')} AS week_start", "1 AS hit"
    )
    return panel.join(
        broadcast(event_weeks.distinct()), "week_start", "left"
    ).selectExpr(*panel.columns, "coalesce(hit, 0) AS has_event")
