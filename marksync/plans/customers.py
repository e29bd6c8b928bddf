"""Loyalty cards: distinct cards over any period from stored daily summaries, and cards that expire.

Distinct counts of days can't be added up.  Sketches can be merged: one of bounded size is
stored per site and day, and every longer period is derived from these alone.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marksync.functions.text import normalise_card
from marksync.plans.repairs import TARGET_OF
from marksync.schemas import ALL_RECEIPT_COLUMNS
from marksync.session import shared_root
from marksync.sources.tables import SITES, Tables
from marksync.sources.targets import Target

#: Base-2 logarithm of a sketch's registers: at most 16 KB each, and a standard error below 1%.
REGISTERS_LOG2 = 14
CARD_SKETCHES = T.StructType([T.StructField("site", T.StringType()), T.StructField("sale_date", T.DateType()),
                              T.StructField("cards", T.BinaryType())])


def daily_card_sketches(t: Tables) -> DataFrame:
    """One sketch of the cards used per site and day, also for days without any card."""
    return (t.receipt_line.where("sale_date IS NOT NULL").groupBy("site", "sale_date")
            .agg(F.hll_sketch_agg(normalise_card(F.col("loyalty_id")), REGISTERS_LOG2).alias("cards")))


def cards_by_period(sketches: DataFrame, periods: tuple[str, ...] = ("week", "month")) -> DataFrame:
    """Estimated distinct cards per site and period (any unit that ``date_trunc`` knows), for
    periods that have at least one day."""
    each = F.explode(F.array(*(F.struct(F.lit(p).alias("period"), F.date_trunc(p, "sale_date").cast("date").alias("first_day"))
                               for p in periods)))
    return (sketches.select("site", "cards", each.alias("p")).groupBy("site", "p.period", "p.first_day")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("cards")).cast("double").alias("cards")))


def distinct_cards_by_period(t: Tables, target: Target) -> DataFrame:
    """Store the daily sketches in ``target`` and derive weeks and months from what it holds."""
    target.replace(daily_card_sketches(t))
    return cards_by_period(target.read())


DISTINCT_CARDS_BY_PERIOD_SQL = """
SELECT site, period, CAST(date_trunc(period, sale_date) AS DATE) AS first_day,
       CAST(count(DISTINCT nullif(upper(trim(loyalty_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '')) AS DOUBLE) AS cards
FROM receipt_line, (VALUES ('week'), ('month')) AS p(period) WHERE sale_date IS NOT NULL GROUP BY ALL
"""


def expire_loyalty_cards(targets: Mapping[str, Target], as_of: dt.date, keep_days: int = 60) -> DataFrame:
    """Erase cards last used more than ``keep_days`` before ``as_of``; return the lines of both targets.

    Use at one site keeps a card at the other, and a card without any date stays.  Each
    target that holds an expired card is rewritten and published at once; a second run, also
    after a stop between the two, only rewrites what is left to do.
    """
    held = {site: targets[TARGET_OF[site]] for site in SITES}
    shared_root(held[SITES[0]].spark)
    card = normalise_card(F.col("loyalty_id"))
    used = functools.reduce(DataFrame.union, [
        target.read().select(card.alias("card"), "sale_date", F.lit(site).alias("site")) for site, target in held.items()])
    expired = (used.where("card IS NOT NULL").groupBy("card")
               .agg(F.max("sale_date").alias("last_day"), *[F.max(F.col("site") == site).alias(site) for site in SITES])
               .where(F.col("last_day") < F.lit(as_of - dt.timedelta(days=keep_days))).checkpoint())
    for site, target in held.items():
        own = expired.where(F.col(site)).select("card", F.lit(True).alias("expired"))
        if own.isEmpty():
            continue
        # Most lines have no card: each gets a key of its own, which no card equals, to spread them.
        key = F.coalesce(card, F.concat(F.lit(" "), F.col("trx_id").cast("string")))
        lines = target.read().withColumn("card", key).join(own, "card", "left")
        target.replace(lines.withColumn("loyalty_id", F.when(F.col("expired").isNull(), F.col("loyalty_id"))))
    return functools.reduce(DataFrame.union, [
        target.read().withColumn("site", F.lit(site)).select(*ALL_RECEIPT_COLUMNS) for site, target in held.items()])
