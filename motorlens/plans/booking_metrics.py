"""Booking metrics: sell-through, volumes, deliveries, cancellations, SLAs and rollups.

Inputs are the per-booking frames of :mod:`motorlens.plans.bookings`. Event views count
each outcome in the month of its own date; cohort views count every outcome in the month
the booking was made. All of them are one aggregate over the bookings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.config import FINANCED_LABELS, MARKETPLACE, MarketplaceConfig
from motorlens.functions.numeric import pct
from motorlens.functions.time import month_start
from motorlens.operators.aggregates import event_counts, subtotals
from motorlens.operators.joins import join_periods
from motorlens.plans.inventory import hub_type


def _unique() -> Column:
    return F.col("is_unique") == 1


def sell_through_event(
    outcomes: DataFrame,
    buckets: Sequence[str] | None = None,
    as_of=None,
    grain: str = "month",
    by: Sequence[str] = ("bucket",),
) -> DataFrame:
    """Event-view sell-through per bucket and month (or ``grain`` 'day'/'week'/'year').

    deliveries and returns count in their own period; booking and total cancellations
    count unique bookings only. ``den`` = deliveries + booking cancels. With ``as_of``,
    only outcomes dated before it count. ``by`` may add dimensions present on the rows
    (dealer_id, category, region, ...); the period column is named after the grain.
    """
    df = outcomes
    if buckets is not None:
        df = df.where(F.col("bucket").isin(list(buckets)))

    def dated(c: str) -> Column:
        return F.when(F.col(c) < F.lit(as_of), F.col(c)) if as_of is not None else F.col(c)

    counts = event_counts(
        df,
        list(by),
        {
            "deliveries": (dated("delivered_final"), None),
            "returns": (dated("returned_on"), None),
            "booking_cancels": (dated("cancelled_on"), _unique()),
            "total_cancels": (dated("any_cancel_on"), _unique()),
        },
        period=grain,
        period_col=grain,
    )
    den = F.col("deliveries") + F.col("booking_cancels")
    net = F.col("deliveries") - F.col("returns")
    return counts.select(
        *by,
        grain,
        "deliveries",
        "returns",
        net.alias("net_deliveries"),
        "booking_cancels",
        "total_cancels",
        pct(F.col("deliveries"), den).alias("str_gross"),
        pct(net, den).alias("str_net"),
    )


def sell_through_cohort(outcomes: DataFrame, as_of, maturity_days: int = 60) -> DataFrame:
    """Cohort-view sell-through per bucket and booking month, with a maturity flag."""
    month = month_start(F.col("booked_on"))
    agg = outcomes.where(F.col("booked_on").isNotNull()).groupBy("bucket", month.alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("delivered") == 1).alias("deliveries"),
        F.count_if(F.col("returned") == 1).alias("returns"),
        F.count_if(_unique() & (F.col("cancelled") == 1)).alias("booking_cancels"),
    )
    den = F.col("deliveries") + F.col("booking_cancels")
    return agg.select(
        "bucket",
        "month",
        "bookings",
        "deliveries",
        "returns",
        "booking_cancels",
        pct(F.col("deliveries"), den).alias("str_gross"),
        pct(F.col("deliveries") - F.col("returns"), den).alias("str_net"),
        (F.lit(as_of).cast("date") >= F.date_add(F.last_day("month"), maturity_days)).alias("mature"),
    )


def is_financed(payment_method: Column, labels: Sequence[str] = FINANCED_LABELS) -> Column:
    return F.coalesce(
        F.lower(F.trim(payment_method)).isin([x.strip().lower() for x in labels]), F.lit(False)
    )


def booking_volume(
    outcomes: DataFrame, financed_labels: Sequence[str] = FINANCED_LABELS
) -> DataFrame:
    """Gross bookings by booking month, unique bookings by first booking month, their
    financed count and share, and active bookings."""
    uniq = _unique()
    counts = event_counts(
        outcomes,
        [],
        {
            "gross_bookings": (F.col("booked_on"), None),
            "unique_bookings": (F.col("first_booked_on"), uniq),
            "financed": (
                F.col("first_booked_on"),
                uniq & is_financed(F.col("payment_method"), financed_labels),
            ),
            "active": (F.col("booked_on"), F.col("active") == 1),
        },
    )
    return counts.where((F.col("gross_bookings") > 0) | (F.col("unique_bookings") > 0)).select(
        "month",
        "gross_bookings",
        "unique_bookings",
        "financed",
        pct(F.col("financed"), F.col("unique_bookings")).alias("financed_share"),
        "active",
    )


def deliveries_by_month(outcomes: DataFrame) -> DataFrame:
    """Gross deliveries, returns and net per month, in the event and the cohort view.

    Summed over all months both views give the same gross and returns.
    """
    event = event_counts(
        outcomes,
        [],
        {"gross": (F.col("delivered_final"), None), "returns": (F.col("returned_on"), None)},
    ).select(F.lit("event").alias("view"), "month", "gross", "returns")
    cohort = (
        outcomes.where(F.col("booked_on").isNotNull())
        .groupBy(month_start(F.col("booked_on")).alias("month"))
        .agg(
            F.count_if(F.col("delivered") == 1).alias("gross"),
            F.count_if(F.col("returned") == 1).alias("returns"),
        )
        .select(F.lit("cohort").alias("view"), "month", "gross", "returns")
    )
    both = event.unionByName(cohort).where((F.col("gross") > 0) | (F.col("returns") > 0))
    return both.withColumn("net", F.col("gross") - F.col("returns"))


def cancellation_rates(outcomes: DataFrame) -> DataFrame:
    """Pre-delivery cancellations and returns per booking month, as rates over bookings."""
    agg = (
        outcomes.where(F.col("booked_on").isNotNull())
        .groupBy(month_start(F.col("booked_on")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.count_if(F.col("cancelled") == 1).alias("cancellations"),
            F.count_if(F.col("returned") == 1).alias("returns"),
        )
    )
    return agg.select(
        "month",
        "bookings",
        "cancellations",
        "returns",
        pct(F.col("cancellations"), F.col("bookings")).alias("cancel_rate"),
        pct(F.col("returns"), F.col("bookings")).alias("return_rate"),
    )


CASH_LABELS = ("contado", "cash", "cash payment")


def sell_through_breakdown(rows: DataFrame, cfg: MarketplaceConfig = MARKETPLACE, brand: str | None = None) -> DataFrame:
    """Monthly event-view sell-through cut four ways: by dealer, category, payment method and hub type.

    ``rows`` are classified outcomes with their dealer. Each counts once under every cut, so the
    values of a cut add up to the bucket's sell-through.
    """
    paid = F.lower(F.trim("payment_method"))
    payment = (
        F.when(paid.isNull(), "unknown")
        .when(is_financed(F.col("payment_method"), cfg.financed_labels), "financed")
        .when(paid.isin(*CASH_LABELS), "cash")
        .otherwise("other")
    )
    cuts = {
        "dealer": F.coalesce(F.col("dealer_id").cast("string"), F.lit("unknown")),
        "category": F.col("category"),
        "payment": payment,
        "hub_type": hub_type(F.col("hub"), brand or cfg.own_hub_brand),
    }
    each = F.explode(F.array(*[F.struct(F.lit(cut).alias("cut"), value.alias("value")) for cut, value in cuts.items()]))
    dates = ("delivered_final", "returned_on", "cancelled_on", "any_cancel_on")
    long = rows.select("bucket", "is_unique", *dates, each.alias("_cut")).select("*", "_cut.*")
    out = sell_through_event(long, by=("bucket", "cut", "value"))
    return out.select("bucket", "month", "cut", "value", *[c for c in out.columns if c not in ("bucket", "month", "cut", "value")])


MONTH_METRICS = ("gross_bookings", "booking_cancels", "deliveries", "returns", "net_deliveries")


def month_to_date_change(outcomes: DataFrame, as_of) -> DataFrame:
    """Bookings, cancellations and deliveries of the month up to ``as_of``, against all of last month
    and against last month up to the same day (or its last day, if it is shorter).

    One row per metric and bucket, 'all' taking every booking; missing counts are 0.
    """
    day = F.lit(as_of).cast("date")
    same_day = F.add_months(day, -1)
    last_month = month_start(same_day)
    periods = {"to_date": (month_start(day), day), "last_month": (last_month, F.last_day(same_day)), "last_month_to_date": (last_month, same_day)}

    def event(metric: str, date: Column, sign: int = 1) -> Column:
        return F.struct(F.lit(metric).alias("metric"), date.alias("day"), F.lit(sign).alias("sign"))

    events = F.explode(F.array(
        event("gross_bookings", F.col("booked_on")),
        event("booking_cancels", F.when(_unique(), F.col("cancelled_on"))),
        event("deliveries", F.col("delivered_final")),
        event("returns", F.col("returned_on")),
        event("net_deliveries", F.col("delivered_final")),
        event("net_deliveries", F.col("returned_on"), -1),
    ))
    dated = outcomes.select("bucket", events.alias("_e")).select("bucket", "_e.*").where(F.col("day").between(last_month, day))
    counts = dated.groupBy("bucket", "metric").agg(*[F.sum(F.when(F.col("day").between(*p), F.col("sign"))).alias(name) for name, p in periods.items()])
    counts = counts.withColumn("bucket", F.explode(F.array("bucket", F.lit("all")))).groupBy("bucket", "metric").agg(*[F.sum(p).alias(p) for p in periods])

    grid = outcomes.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, ("core", "partner", "none", "all")))).alias("bucket"))
    grid = grid.select("bucket", F.explode(F.array(*map(F.lit, MONTH_METRICS))).alias("metric"))
    full = grid.join(counts, ["bucket", "metric"], "left").select("bucket", "metric", *[F.coalesce(p, F.lit(0)).cast("bigint").alias(p) for p in periods])
    changes = [pct(F.col("to_date") - F.col(p), F.col(p)).alias(f"vs_{p}_pct") for p in ("last_month", "last_month_to_date")]
    return full.select("*", *changes)


def periods_to_date(outcomes: DataFrame, as_of) -> DataFrame:
    """Bookings, cancellations and deliveries of the quarter and the year so far and of the last
    twelve months, each against the same days a year earlier.

    Periods end on the day before ``as_of`` and overlap, so a day counts in several of them. One row
    per period and metric; missing counts are 0.
    """
    last = F.date_sub(F.lit(as_of).cast("date"), 1)
    starts = {"quarter_to_date": F.trunc(last, "quarter"), "year_to_date": F.trunc(last, "year"), "last_12_months": F.date_add(F.add_months(last, -12), 1)}
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("period"), start.alias("start"), last.alias("end")) for name, start in starts.items())))
    periods = outcomes.sparkSession.range(1).select(each.alias("_p")).select("_p.*")
    dated = periods.select("period", F.explode(F.array(F.lit(0), F.lit(12))).alias("back"), "start", "end").select(
        "period", "back", *(F.add_months(c, -F.col("back")).alias(c) for c in ("start", "end"))
    )

    events = {
        "gross_bookings": (F.col("booked_on"), None),
        "booking_cancels": (F.col("cancelled_on"), _unique()),
        "deliveries": (F.col("delivered_final"), None),
        "returns": (F.col("returned_on"), None),
    }
    daily = event_counts(outcomes, [], events, period="day", period_col="day").withColumn("net_deliveries", F.col("deliveries") - F.col("returns"))
    metrics = F.explode(F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).alias("n")) for m in MONTH_METRICS)))
    counts = join_periods(daily, dated, "day").select("period", "back", metrics.alias("_m")).groupBy("period", "_m.metric").agg(
        F.sum(F.when(F.col("back") == 0, F.col("_m.n"))).alias("value"), F.sum(F.when(F.col("back") > 0, F.col("_m.n"))).alias("year_before")
    )
    grid = periods.withColumn("metric", F.explode(F.array(*map(F.lit, MONTH_METRICS))))
    full = grid.join(counts, ["period", "metric"], "left").select(
        "period", "start", "end", "metric", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("value", "year_before"))
    )
    return full.withColumn("change_pct", pct(F.col("value") - F.col("year_before"), F.col("year_before")))


SLA_MEASURES = {
    "to_delivery": "delivered_final",
    "to_any_cancel": "any_cancel_on",
    "to_booking_cancel": "cancelled_on",
}


def sla_values(outcomes: DataFrame, measures: dict[str, str] = SLA_MEASURES) -> DataFrame:
    """One row per booking and measure: whole days from booking, NULL and negative dropped."""
    items = [
        F.struct(F.lit(m).alias("measure"), F.datediff(F.col(c), F.col("booked_on")).alias("days"))
        for m, c in measures.items()
    ]
    return (
        outcomes.select("dealer_id", F.explode(F.array(*items)).alias("_m"))
        .select("dealer_id", "_m.measure", "_m.days")
        .where(F.col("days").isNotNull() & (F.col("days") >= 0))
    )


def booking_sla(outcomes: DataFrame) -> DataFrame:
    """Exact distribution of days to delivery and to cancellation, overall and per dealer.

    One ``rollup(measure, dealer_id)`` gives both scopes in a single aggregate.
    """
    vals = sla_values(outcomes)
    v = F.col("days")
    agg = vals.rollup("measure", "dealer_id").agg(
        F.grouping_id("measure", "dealer_id").alias("_gid"),
        F.count(v).alias("n"),
        F.avg(v.cast("double")).alias("mean"),
        F.percentile(v, F.lit(0.25)).alias("p25"),
        F.percentile(v, F.lit(0.5)).alias("median"),
        F.percentile(v, F.lit(0.75)).alias("p75"),
        F.max(v).alias("max"),
    )
    out = agg.where(
        (F.col("_gid") == 1) | ((F.col("_gid") == 0) & F.col("dealer_id").isNotNull())
    ).select(
        "measure",
        F.when(F.col("_gid") == 1, "all").otherwise("dealer").alias("scope"),
        F.col("dealer_id").cast("bigint").alias("dealer_id"),
        "n",
        "mean",
        "p25",
        "median",
        "p75",
        F.col("max").cast("int").alias("max"),
    )
    return out


def approx_delivery_quantiles(outcomes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of days to delivery per dealer (NULL dealer is a group).

    ``percentile_approx`` keeps a bounded sketch per group, so a dealer with a third of all
    bookings costs the same memory as a small one; rank error is at most n / accuracy.
    """
    vals = sla_values(outcomes, {"to_delivery": "delivered_final"})
    q = F.percentile_approx(F.col("days"), [0.25, 0.5, 0.75], accuracy)
    return (
        vals.groupBy("dealer_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            F.col("dealer_id").cast("bigint").alias("dealer_id"),
            "n",
            F.col("_q")[0].cast("double").alias("p25"),
            F.col("_q")[1].cast("double").alias("median"),
            F.col("_q")[2].cast("double").alias("p75"),
        )
    )


def source_group(dealer_id: Column, cfg: MarketplaceConfig = MARKETPLACE) -> Column:
    lessors = list(cfg.lessor_dealer_ids)
    g = F.when(dealer_id == F.lit(cfg.fleet_dealer_id), "fleet")
    if lessors:
        g = g.when(dealer_id.isin(lessors), "lessor")
    return g.otherwise("agencies")


def category_report(
    outcomes: DataFrame, start=None, end=None, cfg: MarketplaceConfig = MARKETPLACE
) -> DataFrame:
    """Deliveries in [start, end] by bucket, category and source group with subtotals."""
    d = F.col("delivered_final")
    rows = outcomes.where(d.isNotNull())
    if start is not None:
        rows = rows.where(d >= F.lit(start))
    if end is not None:
        rows = rows.where(d <= F.lit(end))
    rows = rows.withColumn("source_group", source_group(F.col("dealer_id"), cfg))
    out = subtotals(
        rows,
        ["bucket", "category", "source_group"],
        [
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(~F.coalesce(F.col("returned") == 1, F.lit(False))).alias("net_deliveries"),
        ],
        ["total", "bucket", "category", "detail"],
    )
    return out.select("level", "bucket", "category", "source_group", "deliveries", "net_deliveries")


def sell_through_mom(ste: DataFrame) -> DataFrame:
    """Each event-view row with the same bucket's previous calendar month.

    A self-join on ``month = add_months(prev, 1)``: a missing month gives NULL and never
    borrows an older one.
    """
    prev = ste.select(
        F.col("bucket").alias("_b"),
        F.add_months(F.col("month"), 1).alias("_m"),
        F.col("str_net").alias("prev_str_net"),
        F.col("net_deliveries").alias("prev_net_deliveries"),
    )
    j = ste.join(
        prev, (ste["bucket"].eqNullSafe(prev["_b"])) & (ste["month"] == prev["_m"]), "left"
    )
    return j.select(
        "bucket",
        "month",
        "str_net",
        "prev_str_net",
        (F.col("str_net") - F.col("prev_str_net")).alias("str_net_change"),
        "net_deliveries",
        "prev_net_deliveries",
        pct(F.col("net_deliveries") - F.col("prev_net_deliveries"), F.col("prev_net_deliveries")).alias(
            "net_deliveries_change_pct"
        ),
    )


STE_METRICS = (
    "deliveries", "returns", "net_deliveries", "booking_cancels", "total_cancels",
    "str_gross", "str_net",
)


def check_against_expected(ste: DataFrame, expected: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Compare computed sell-through metrics with stored values; report each expected row.

    status: 'missing' when there is no computed value, 'ok' within ``tolerance``
    (absolute), else 'mismatch'.
    """
    stack = ", ".join(f"'{m}', cast({m} as double)" for m in STE_METRICS)
    long = ste.selectExpr(
        "bucket as _b", "month as _mo", f"stack({len(STE_METRICS)}, {stack}) as (_metric, actual)"
    )
    e = expected.select(
        "bucket", "month", "metric", F.col("value").cast("double").alias("expected")
    )
    j = e.join(
        long,
        e["bucket"].eqNullSafe(long["_b"]) & (e["month"] == long["_mo"]) & (e["metric"] == long["_metric"]),
        "left",
    )
    diff = F.col("actual") - F.col("expected")
    return j.select(
        "bucket",
        "month",
        "metric",
        "expected",
        "actual",
        diff.alias("diff"),
        F.when(F.col("actual").isNull(), "missing")
        .when(F.abs(diff) <= F.lit(float(tolerance)), "ok")
        .otherwise("mismatch")
        .alias("status"),
    )
