"""Marketing attribution: campaign parameters, channels, first touch and the merged source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crestline import settings as S
from crestline.functions import text, times
from crestline.operators.windows import latest_per_key
from crestline.settings import Settings

#: Channels that say nothing about what brought a visitor.
NO_CHANNELS = ("", "undefined", "direct", "in_app")


def campaign_param_decode(page_views: DataFrame) -> DataFrame:
    """Decoded utm_* parameters of every page view URL."""
    url = F.col("page_url")
    return page_views.select(
        "message_id", *[text.decode_param(text.query_param(url, p)).alias(p) for p in S.CAMPAIGN_PARAMS]
    )


def _host_has(host: Column, needles) -> Column:
    return text.contains_any(host, needles)


def channel_of(campaign_source: Column, referrer: Column) -> tuple[Column, Column]:
    """(channel, referrer): campaign source first, then the referrer's host by rule."""
    host = text.url_host(referrer)
    blank = referrer.isNull() | (F.trim(referrer) == "")
    in_app = F.coalesce(host.contains(S.IN_APP_HOST), F.lit(False))
    channel = (
        F.when(campaign_source.isNotNull(), F.lower(campaign_source))
        .when(blank, F.lit("direct"))
        .when(_host_has(host, S.SEARCH_HOSTS), F.lit("search"))
        .when(host.contains("facebook") | (host == "t.co") | host.endswith(".t.co"), F.lit("social"))
        .when(host.contains(S.APP_STORE_HOST), F.lit("app_store"))
        .when(in_app, F.lit("in_app"))
        .otherwise(host)
    )
    cleaned = F.when(campaign_source.isNull() & ~blank & in_app, F.lit("")).otherwise(referrer)
    return channel, cleaned


def referrer_channels(page_views: DataFrame) -> DataFrame:
    channel, referrer = channel_of(F.col("campaign_source"), F.col("page_referrer"))
    return page_views.select("message_id", channel.alias("channel"), referrer.alias("referrer"))


def _is_touch() -> Column:
    host = text.url_host(F.col("page_referrer"))
    return F.col("campaign_source").isNotNull() | F.coalesce(_host_has(host, S.SEARCH_HOSTS), F.lit(False))


def latest_installs(page_views: DataFrame) -> DataFrame:
    """Each user's latest visit to the install page."""
    path = F.regexp_extract(F.col("page_url"), r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    installs = page_views.where(path.startswith("/install") & F.col("user_id").isNotNull())
    return latest_per_key(installs, ["user_id"], [F.col("event_ts").desc(), F.col("message_id").desc()]).select(
        "user_id", "anonymous_id", F.col("event_ts").alias("installed_at")
    )


def first_touch_attribution(page_views: DataFrame) -> DataFrame:
    """Each user's first campaign or search visit at or before their (latest) install view.

    A visitor's earliest touch is at or before the install exactly when any touch is, so one
    aggregate per visitor replaces a range join; a busy visitor collapses map-side."""
    latest = latest_installs(page_views)
    touch = F.struct(
        F.col("event_ts").alias("at"),
        F.col("message_id").alias("id"),
        F.col("campaign_source").alias("source"),
        F.col("campaign_name").alias("campaign"),
        F.col("page_referrer").alias("referrer"),
    )
    firsts = page_views.where(_is_touch()).groupBy("anonymous_id").agg(F.min(touch).alias("_f"))
    j = latest.join(firsts, "anonymous_id", "left")
    hit = F.col("_f.at") <= F.col("installed_at")

    def field(name: str) -> Column:
        return F.when(hit, F.col(f"_f.{name}"))

    return j.select(
        "user_id",
        "installed_at",
        field("at").alias("first_touch_at"),
        field("source").alias("first_touch_source"),
        field("campaign").alias("first_touch_campaign"),
        field("referrer").alias("first_touch_referrer"),
    )


def server_installs(app_lifecycle: DataFrame) -> DataFrame:
    """Latest server-side install event per lower-cased shop."""
    rows = app_lifecycle.where(F.col("event") == "app_installed").withColumn(
        "shop_subdomain", F.lower(F.col("shop_subdomain"))
    )
    return latest_per_key(rows, ["shop_subdomain"], [F.col("event_ts").desc(), F.col("event_id").desc()])


def attribution_merge(first_touch: DataFrame, app_lifecycle: DataFrame) -> DataFrame:
    """Client-side first touch first, then the server install's UTM fields; medium is server-only."""
    server = server_installs(app_lifecycle)
    j = server.join(
        first_touch.withColumnRenamed("user_id", "shop_subdomain"), "shop_subdomain", "left"
    )
    return j.select(
        "shop_subdomain",
        F.coalesce(F.col("first_touch_source"), F.col("utm_source")).alias("source"),
        F.coalesce(F.col("first_touch_campaign"), F.col("utm_campaign")).alias("campaign"),
        F.col("utm_medium").alias("medium"),
        F.coalesce(F.col("first_touch_referrer"), F.col("referer")).alias("referrer"),
    )


def acquisition_journeys(page_views: DataFrame, s: Settings) -> DataFrame:
    """The channels that each installing user touched before, on all devices, with the first and last touch.

    Views without a user count for every user that their visitor is known as. Views whose channel can't be
    told are no touches."""
    channel, _ = channel_of(F.col("campaign_source"), F.col("page_referrer"))
    touches = page_views.select(
        "user_id", "anonymous_id", "event_ts", "message_id", channel.alias("channel"), F.nullif("campaign_name", F.lit("")).alias("campaign")
    ).where(~F.col("channel").isin(*NO_CHANNELS))
    known_as = page_views.where("user_id IS NOT NULL").select("anonymous_id", "user_id").distinct()
    unnamed = touches.where("user_id IS NULL").drop("user_id").join(known_as, "anonymous_id")
    installs = latest_installs(page_views).select("user_id", "installed_at")
    journeys = touches.where("user_id IS NOT NULL").unionByName(unnamed).join(installs, "user_id").where("event_ts <= installed_at")

    # A change of channel is found within a day first, so that a user with very many touches is spread over tasks.
    day = Window.partitionBy("user_id", F.to_date("event_ts")).orderBy("event_ts", "message_id")
    changed = ~F.col("channel").eqNullSafe(F.lag("channel").over(day))
    touch = F.struct("event_ts", "message_id", "channel", "campaign").alias("touch")
    found = journeys.select("user_id", touch, changed.alias("changed")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("touches"), F.min("touch").alias("first"), F.max("touch").alias("last"),
        F.array_sort(F.collect_list(F.when(F.col("changed"), F.col("touch")))).alias("turns"))
    turns = F.filter("turns", lambda turn, i: ~turn["channel"].eqNullSafe(F.get("turns", i - 1)["channel"]))

    def fields(which: str) -> list[Column]:
        t = F.col(which)
        return [t["channel"].alias(f"{which}_touch_channel"), t["campaign"].alias(f"{which}_touch_campaign"),
                times.to_local(t["event_ts"], s.tz).alias(f"{which}_touch_at_pt")]

    return installs.join(found, "user_id", "left").select(
        "user_id", "installed_at", F.coalesce("touches", F.lit(0)).cast("long").alias("touches"),
        F.array_join(F.transform(turns, lambda turn: turn["channel"]), " > ").alias("channel_path"), *fields("first"), *fields("last"),
        times.day_boundaries(times.to_local(F.col("first.event_ts"), s.tz), times.to_local(F.col("installed_at"), s.tz)).alias("days_to_install"))


def campaign_performance(merged: DataFrame, activation: DataFrame, ltv: DataFrame) -> DataFrame:
    """Shops won by each source and campaign, how many of them were activated and pay, and their revenue.

    Case and padding of the names don't matter; shops without attribution share the row of two empty names."""
    def tidy(name: str) -> Column:
        return F.coalesce(F.nullif(F.lower(F.trim(name)), F.lit("undefined")), F.lit("")).alias(name)

    shops = merged.select("shop_subdomain", tidy("source"), tidy("campaign"))
    known = shops.join(activation.select("shop_subdomain", "is_activated"), "shop_subdomain", "left").join(
        ltv.select("shop_subdomain", "ltv_total"), "shop_subdomain", "left")
    return known.groupBy("source", "campaign").agg(
        F.count(F.lit(1)).alias("shops"), F.count_if("is_activated").alias("activated_shops"),
        F.count_if(F.col("ltv_total") > 0).alias("paying_shops"),
        F.coalesce(F.sum("ltv_total"), F.lit(0)).cast("decimal(38,2)").alias("ltv_total"))
