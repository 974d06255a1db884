"""What a customer's purchases tell in their order: the profile known at the time,
shopping trips, refunds of earlier purchases, and ways between merchants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.predicates import known
from tillroll.operators.history import earlier_values
from tillroll.operators.spread import LOOKUP_ROWS, lookup, spread
from tillroll.session import checkpoint_root

PROFILE = ("person_type", "sex", "income_band", "digital_profile", "age_band", "customer_district")
TRIP_GAP_HOURS = 6
REFUND_DAYS = 365
DAMPING = 0.85
# Steps of the ranking between two checks, and the largest change that ends it.
RANK_STEPS, RANK_CHANGE = 5, 1e-6


def _once(tx: DataFrame) -> DataFrame:
    """Every transaction once: repeated rows of an id are copies."""
    return spread(tx, "txn_id").dropDuplicates(["txn_id"])


def _if_known(column: str) -> Column:
    return F.when(known(column), F.col(column))


def customer_profile_as_of(tx: DataFrame) -> DataFrame:
    """Every transaction with its customer's segments; a missing one is filled from the
    latest earlier purchase of the customer that has it, never from a later one."""
    rows = _once(tx.select("txn_id", "customer_id", "txn_date", *PROFILE)).select(
        "txn_id", "txn_date", *[_if_known(c).alias(c) for c in ("customer_id", *PROFILE)])
    named = rows.where("customer_id IS NOT NULL")
    filled = earlier_values(named, ["customer_id"], ["txn_date", "txn_id"], {f"earlier_{c}": F.col(c) for c in PROFILE},
                            counted=tx.where(known("customer_id")))
    full = filled.select("txn_id", "customer_id", *[F.coalesce(c, f"earlier_{c}").alias(c) for c in PROFILE])
    return full.unionByName(rows.where("customer_id IS NULL").drop("txn_date"))


def _six_digits(time: str) -> Column:
    return F.when(F.length(time) < 6, F.lpad(time, 6, "0")).otherwise(F.col(time))


def shopping_trips(tx: DataFrame, gap_hours: int = TRIP_GAP_HOURS) -> DataFrame:
    """Each known customer's purchases joined into trips: a trip ends when the customer
    buys nothing for ``gap_hours``.  Purchases without a possible time are left out."""
    buyers = tx.where(known("customer_id"))
    rows = _once(buyers.select("txn_id", "customer_id", "merchant_id", "amount", "txn_date", "txn_time"))
    time = _six_digits("txn_time")
    rows = rows.where(time.rlike("^([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]$"))
    part = lambda start: F.substring(time, start, 2).cast("bigint")
    seconds = F.unix_date("txn_date").cast("bigint") * 86400 + part(1) * 3600 + part(3) * 60 + part(5)
    order = ["txn_date", "second", "txn_id"]
    rows = earlier_values(rows.withColumn("second", seconds), ["customer_id"], order, {"previous": F.col("second")}, counted=buyers)
    first = F.when(F.col("previous").isNull() | (F.col("second") - F.col("previous") >= gap_hours * 3600), F.col("second"))
    rows = earlier_values(rows.withColumn("first", first), ["customer_id"], order, {"earlier_first": F.col("first")}, counted=buyers)
    trips = rows.groupBy("customer_id", F.coalesce("first", "earlier_first").alias("start")).agg(
        F.max("second").alias("end"), F.count("*").alias("purchases"), F.count_distinct("merchant_id").alias("merchants"),
        F.sum("amount").cast("double").alias("total_amount"))
    return trips.select("customer_id", F.timestamp_seconds("start").alias("trip_start"), F.timestamp_seconds("end").alias("trip_end"),
                        "purchases", "merchants", "total_amount")


def refund_matches(tx: DataFrame, days: int = REFUND_DAYS) -> DataFrame:
    """Every refund with the latest earlier purchase it can take back: same merchant and
    known customer, at least the refunded amount, at most ``days`` days before.

    Only purchases of customers with a refund at the merchant are looked at.  They and the
    refunds are ranked by amount.  The ranks above a refund fall into at most log2(n)
    blocks of a binary tree, and each purchase lies in as many; so every refund looks for
    the latest purchase in a few blocks instead of comparing itself with all of them.
    """
    rows = _once(tx.select("txn_id", "merchant_id", "customer_id", "amount", "txn_date", "txn_time")).withColumn("txn_time", _six_digits("txn_time"))
    pair = ["merchant_id", "customer_id"]
    refunds = rows.where("amount < 0")
    fitting = rows.where(known("customer_id") & (F.col("amount") != 0)).join(refunds.select(*pair).distinct(), pair, "left_semi")
    # Of equal amounts the refund stands first, so that all ranks above it fit.
    by_amount = Window.partitionBy(*pair).orderBy(F.abs("amount"), F.col("amount") > 0, "txn_id")
    ranked = fitting.withColumns({"rank": F.row_number().over(by_amount), "size": F.count("*").over(Window.partitionBy(*pair))})
    levels = F.sequence(F.lit(0), F.floor(F.log2("size")).cast("int"))
    block = lambda level: F.call_function("shiftright", F.col("rank"), level)
    odd = lambda level: block(level).bitwiseAND(F.lit(1)) == 1
    own = F.transform(F.filter(levels, odd), lambda v: F.struct(v.alias("level"), block(v).alias("block")))
    above = F.transform(F.filter(levels, lambda v: ~odd(v)), lambda v: F.struct(v.alias("level"), (block(v) + 1).alias("block")))
    places = ranked.select(*pair, "txn_id", "amount", "txn_date", "txn_time", F.explode(F.when(F.col("amount") > 0, own).otherwise(above)).alias("at"))
    places = places.select(*pair, "txn_id", "amount", "txn_date", "txn_time", "at.level", "at.block")
    purchase = F.when(F.col("amount") > 0, F.struct("txn_date", "txn_time", "txn_id"))
    found = earlier_values(places, [*pair, "level", "block"], ["txn_date", "txn_time", "txn_id"], {"purchase": purchase})
    latest = found.where("amount < 0").groupBy(F.col("txn_id").alias("refund_id")).agg(F.max("purchase").alias("purchase"))
    matched = refunds.select(F.col("txn_id").alias("refund_id"), "merchant_id", (-F.col("amount")).cast("decimal(18,2)").alias("refunded_amount"),
                             "txn_date").join(latest, "refund_id", "left")
    apart = F.datediff("txn_date", "purchase.txn_date")
    return matched.select("refund_id", "merchant_id", "refunded_amount", F.when(apart <= days, F.col("purchase.txn_id")).alias("purchase_id"),
                          F.when(apart <= days, apart).alias("days_between"))


def merchant_moves(tx: DataFrame) -> DataFrame:
    """``(source, merchant_id, moves)``: how often known customers went from one merchant to
    another for their next purchase.  Rows with no source count first purchases and returns."""
    buyers = tx.where(known("customer_id"))
    rows = _once(buyers.select("txn_id", "customer_id", "merchant_id", "txn_date"))
    steps = earlier_values(rows, ["customer_id"], ["txn_date", "txn_id"], {"previous": F.col("merchant_id")}, counted=buyers)
    source = F.when(F.col("previous") != F.col("merchant_id"), F.col("previous"))
    return steps.groupBy(source.alias("source"), "merchant_id").agg(F.count("*").alias("moves"))


def merchant_flow_rank(tx: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Merchants scored by the customers that come to them from other merchants, each
    merchant passing on its own score in proportion to where its customers go.

    Merchants nobody leaves pass their score on to all.  That adds the same to every
    merchant, so scores are computed without it and scaled to sum to 1 at the end.
    """
    checkpoint_root(tx.sparkSession)
    moves = merchant_moves(tx).checkpoint()
    between = moves.where("source IS NOT NULL")
    leaving = between.groupBy(F.col("source").alias("merchant_id")).agg(F.sum("moves").alias("moves_out"))
    merchants = moves.where("merchant_id IS NOT NULL").groupBy("merchant_id").agg(F.sum(F.when(F.col("source").isNotNull(), F.col("moves"))).alias("moves_in"))
    merchants = merchants.join(leaving, "merchant_id", "left").fillna(0, ["moves_in", "moves_out"])
    # The steps go by short numbers; scores are sent to the moves, which stay where they are.
    merchants = merchants.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    sources = lookup(merchants.select(F.col("merchant_id").alias("source"), F.col("number").alias("from"), "moves_out"))
    targets = lookup(merchants.select("merchant_id", F.col("number").alias("to")))
    shares = between.join(sources, "source").join(targets, "merchant_id").select(
        "from", "to", (F.col("moves") / F.col("moves_out") * damping).alias("share")).checkpoint()
    few = merchants.count() <= LOOKUP_ROWS
    scores = merchants.select("number", F.lit(1.0).alias("score"))
    change = 1.0
    while change > RANK_CHANGE:
        for step in range(RANK_STEPS):
            known_scores = (F.broadcast(scores) if few else scores).withColumnRenamed("number", "from")
            passed = shares.join(known_scores, "from").select(F.col("to").alias("number"), (F.col("share") * F.col("score")).alias("score"))
            before, last = scores, step + 1 == RANK_STEPS
            scores = passed.union(merchants.select("number", F.lit(1.0))).groupBy("number").agg(F.sum("score").alias("score"))
            if last:  # with the score one step earlier, to see what still changes
                scores = scores.join(before.withColumnRenamed("score", "before"), "number").checkpoint()
        change = scores.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))).first()[0] or 0.0
        scores = scores.drop("before")
    total = scores.agg(F.sum("score").alias("total"))
    return merchants.join(scores, "number").crossJoin(total).select(
        "merchant_id", "moves_in", "moves_out", (F.col("score") / F.col("total")).alias("score"))


CUSTOMER_PROFILE_AS_OF_SQL = "WITH t AS (SELECT DISTINCT ON (txn_id) * FROM purchases)" + """
SELECT txn_id, nullif(customer_id, 'null') AS customer_id""" + "".join(f""",
  CASE WHEN customer_id <> 'null' THEN last_value(nullif({c}, 'null') IGNORE NULLS) OVER w ELSE nullif({c}, 'null') END AS {c}""" for c in PROFILE) + """
FROM t WINDOW w AS (PARTITION BY customer_id ORDER BY txn_date, txn_id)
"""
SHOPPING_TRIPS_SQL = r"""
WITH t AS (SELECT DISTINCT ON (txn_id) *, CASE WHEN length(txn_time) < 6 THEN lpad(txn_time, 6, '0') ELSE txn_time END AS hms FROM purchases
), m AS (
  SELECT *, txn_date + to_hours(CAST(hms[1:2] AS INT)) + to_minutes(CAST(hms[3:4] AS INT)) + to_seconds(CAST(hms[5:6] AS INT)) AS moment
  FROM t WHERE customer_id <> 'null' AND regexp_full_match(hms, '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]')
), g AS (
  SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY customer_id ORDER BY moment, txn_id) < INTERVAL 6 HOURS, false) AS same FROM m
), n AS (SELECT *, count_if(NOT same) OVER (PARTITION BY customer_id ORDER BY moment, txn_id) AS trip FROM g)
SELECT customer_id, min(moment) AS trip_start, max(moment) AS trip_end, count(*) AS purchases, count(DISTINCT merchant_id) AS merchants,
  CAST(sum(amount) AS DOUBLE) AS total_amount
FROM n GROUP BY customer_id, trip
"""
REFUND_MATCHES_SQL = """
WITH t AS (
  SELECT DISTINCT ON (txn_id) *, CASE WHEN length(txn_time) < 6 THEN lpad(txn_time, 6, '0') ELSE txn_time END AS hms FROM purchases
), f AS (
  SELECT r.txn_id AS refund_id, p.txn_id AS purchase_id, r.txn_date - p.txn_date AS days_between,
    row_number() OVER (PARTITION BY r.txn_id ORDER BY p.txn_date DESC, p.hms DESC NULLS LAST, p.txn_id DESC) AS nth
  FROM t AS r JOIN t AS p USING (merchant_id, customer_id)
  WHERE r.amount < 0 AND customer_id <> 'null' AND p.amount >= -r.amount AND r.txn_date - p.txn_date <= 365
    AND (p.txn_date, coalesce(p.hms, ''), p.txn_id) < (r.txn_date, coalesce(r.hms, ''), r.txn_id)
)
SELECT txn_id AS refund_id, merchant_id, CAST(-amount AS DECIMAL(18,2)) AS refunded_amount, purchase_id, CAST(days_between AS INT) AS days_between
FROM t LEFT JOIN f ON refund_id = txn_id AND nth = 1 WHERE amount < 0
"""
