"""What clients do within a visit: the way to a purchase, and products viewed together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.products import is_product_url, product_id, product_name, url_path
from accesslens.functions.windows import bucket_start
from accesslens.operators.lineage import materialize
from accesslens.operators.reports import timed_aggregate
from accesslens.operators.sessions import DEFAULT_GAP_SECONDS, assign_sessions

VISIT = ["ip", "session_start"]


def purchase_funnel(
    requests: DataFrame,
    cart: str = "/cart",
    checkout: str = "/checkout",
    gap_seconds: int = DEFAULT_GAP_SECONDS,
) -> DataFrame:
    """Visits per UTC hour of their start, and how many reach a product page, then the cart, then checkout.

    A step counts at or after the step before it. Requests first collapse to
    one row per client and second that tells which steps were requested, so a
    busy client costs at most one row per second.
    """
    asked = {
        "_product": is_product_url(F.col("url")),
        "_cart": url_path(F.col("url")) == cart,
        "_checkout": url_path(F.col("url")) == checkout,
    }
    flags = [F.max(F.coalesce(hit, F.lit(False))).alias(name) for name, hit in asked.items()]
    seconds = materialize(timed_aggregate(requests.where(F.col("ip") != ""), ["ip", "timestamp"], flags))
    steps = materialize(assign_sessions(seconds, gap_seconds))

    visits = steps.groupBy(*VISIT).agg(
        F.min(F.when(F.col("_product"), F.col("timestamp"))).alias("_first_product"),
        F.max(F.when(F.col("_checkout"), F.col("timestamp"))).alias("_last_checkout"),
    )
    carts = (
        steps.where("_cart")
        .select(*VISIT, "timestamp")
        .join(visits.where(F.col("_first_product").isNotNull()), VISIT)
        .where(F.col("timestamp") >= F.col("_first_product"))
        .groupBy(*VISIT)
        .agg(F.min("timestamp").alias("_first_cart"))
    )
    return (
        visits.join(carts, VISIT, "left")
        .groupBy(bucket_start(F.col("session_start"), 3600).alias("start_time"))
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count("_first_product").alias("product_visits"),
            F.count("_first_cart").alias("cart_visits"),
            F.count_if(F.col("_last_checkout") >= F.col("_first_cart")).alias("checkout_visits"),
        )
    )


def co_viewed_products(requests: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Pairs of products requested in the same visit, with the Jaccard similarity of their visits.

    Visits with the same products are counted together before pairs are made,
    so pairs are made once for each different selection, not for each visit.
    """
    url = F.col("url")
    name, number = product_name(url), product_id(url)
    product = F.when(is_product_url(url) & (name != "") & (number != ""), F.struct(name.alias("name"), number.alias("id")))
    views = requests.where(F.col("ip") != "").select("ip", "timestamp", product.alias("product"))
    hits = materialize(timed_aggregate(views, ["ip", "timestamp", "product"], []))
    times = materialize(hits.select("ip", "timestamp").distinct())
    starts = assign_sessions(times, gap_seconds)

    baskets = (
        hits.where(F.col("product").isNotNull())
        .join(starts, ["ip", "timestamp"])
        .groupBy(*VISIT)
        .agg(F.sort_array(F.collect_set("product")).alias("products"))
    )
    selections = materialize(baskets.groupBy("products").agg(F.count(F.lit(1)).alias("visits")))

    totals = selections.select(F.explode("products").alias("product"), "visits").groupBy("product").agg(F.sum("visits").alias("total"))
    pairs = (
        selections.where(F.size("products") > 1)
        .select(F.posexplode("products").alias("place", "a"), "products", "visits")
        .select("a", F.explode(F.expr("slice(products, place + 2, size(products))")).alias("b"), "visits")
        .groupBy("a", "b")
        .agg(F.sum("visits").alias("visits"))
    )
    of_a = totals.select(F.col("product").alias("a"), F.col("total").alias("visits_a"))
    of_b = totals.select(F.col("product").alias("b"), F.col("total").alias("visits_b"))
    either = F.col("visits_a") + F.col("visits_b") - F.col("visits")
    return pairs.join(of_a, "a").join(of_b, "b").select(
        F.col("a.name").alias("name_a"),
        F.col("a.id").alias("id_a"),
        F.col("b.name").alias("name_b"),
        F.col("b.id").alias("id_b"),
        "visits",
        "visits_a",
        "visits_b",
        (F.col("visits") / either).alias("similarity"),
    )


def visits_lost_to_errors(requests: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Per failing URL: its failures (5xx), the visits that met them, and those that ended there.

    A visit is lost if nothing answered it with a status from 100 to 499 after
    its last failure of the URL. Requests first collapse to one row per client
    and second, so a busy client costs at most one row per second.
    """
    rows = requests.where(F.col("ip") != "")
    answered = F.max(F.coalesce(F.col("status").between(100, 499), F.lit(False))).alias("_answered")
    visits = materialize(assign_sessions(materialize(timed_aggregate(rows, ["ip", "timestamp"], [answered])), gap_seconds))
    last_answers = visits.where("_answered").groupBy(*VISIT).agg(F.max("timestamp").alias("_last_answer"))
    failures = timed_aggregate(rows.where(F.col("status").between(500, 599)), ["ip", "timestamp", "url"], [F.count("*").alias("_n")])
    met = failures.join(visits, ["ip", "timestamp"]).groupBy(*VISIT, "url").agg(F.sum("_n").alias("_n"), F.max("timestamp").alias("_last"))
    went_on = F.coalesce(F.col("_last_answer") > F.col("_last"), F.lit(False))
    return (
        met.join(last_answers, VISIT, "left")
        .groupBy("url")
        .agg(F.sum("_n").alias("failures"), F.count("*").alias("visits"), F.count_if(~went_on).alias("lost"))
        .withColumn("lost_share", F.col("lost") / F.col("visits"))
    )
