"""Traffic rollups over cleaned calls: by day, hour, location, file and handset.

Every rollup is a grouped aggregation whose partial step runs before the
shuffle, so a hot caller, cell or day reaches the exchange as one partial
row per task. Rankings over a caller's days are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialstat.functions import batch_date_of_file, call_hour
from dialstat.operators.calls import CALLEE, CALLER, DURATION, IMEI, LOCATION, SOURCE, START
from dialstat.operators.profile import WORKING_HOURS, rank_values

CALL_DATE = "call_date"


def _dated(clean: DataFrame) -> DataFrame:
    return clean.where(F.col(START).isNotNull()).withColumn(CALL_DATE, F.to_date(START))


def daily_active_callers(clean: DataFrame) -> DataFrame:
    """Distinct calling numbers and calls per calendar date of the start time."""
    return _dated(clean).groupBy(CALL_DATE).agg(
        F.count_distinct(CALLER).alias("active_callers"), F.count(F.lit(1)).alias("calls")
    )


def approx_daily_active_callers(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact calls and a HyperLogLog++ estimate of distinct callers per date.

    The sketch has a fixed size per date whatever the number of callers, and
    ``rsd`` is its relative standard deviation.
    """
    return _dated(clean).groupBy(CALL_DATE).agg(
        F.count(F.lit(1)).alias("calls"), F.approx_count_distinct(CALLER, rsd).alias("approx_active_callers")
    )


def daily_location_traffic(clean: DataFrame) -> DataFrame:
    """Calls, total duration and distinct callers per call date and cell."""
    return _dated(clean).groupBy(CALL_DATE, LOCATION).agg(
        F.count(F.lit(1)).alias("calls"),
        F.try_sum(DURATION).alias("total_duration"),
        F.count_distinct(CALLER).alias("distinct_callers"),
    )


def hourly_call_histogram(clean: DataFrame, hours: tuple[int, int] = WORKING_HOURS) -> DataFrame:
    """Calls and mean duration per hour of day, with the working-hour flag."""
    return (
        clean.where(F.col(START).isNotNull())
        .groupBy(call_hour(START).alias("call_hour"))
        .agg(F.count(F.lit(1)).alias("calls"), F.avg(DURATION).alias("mean_duration"))
        .withColumn("is_working_hour", F.col("call_hour").between(*hours))
    )


def late_arrivals_by_file(clean: DataFrame) -> DataFrame:
    """Calls each daily file delivers for other days, by call date and delay."""
    batch = batch_date_of_file(SOURCE)
    return (
        _dated(clean)
        .where(F.col(CALL_DATE) != batch)
        .groupBy(SOURCE, CALL_DATE)
        .agg(F.count(F.lit(1)).alias("calls"))
        .select(SOURCE, CALL_DATE, F.date_diff(batch, F.col(CALL_DATE)).cast("int").alias("lag_days"), "calls")
    )


def top_callers(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` numbers with the most calls, ranked 1..k, ties by number.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of k rows per partition, so no full sort takes place.
    """
    counts = clean.where(F.col(CALLER).isNotNull()).groupBy(CALLER).agg(F.count(F.lit(1)).alias("calls"))
    top = counts.orderBy(F.col("calls").desc(), F.col(CALLER).asc()).limit(k)
    w = Window.orderBy(F.col("calls").desc(), F.col(CALLER).asc())
    return top.select(F.row_number().over(w).cast("int").alias("caller_rank"), CALLER, "calls")


def top_called_numbers(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most called numbers, with the distinct callers of each.

    Distinct callers are counted only for the k winners: the winner list is
    at most k rows, so it is broadcast to filter the calls.
    """
    calls = clean.where(F.col(CALLEE).isNotNull())
    counts = calls.groupBy(CALLEE).agg(F.count(F.lit(1)).alias("calls"))
    top = counts.orderBy(F.col("calls").desc(), F.col(CALLEE).asc()).limit(k)
    callers = (
        calls.join(F.broadcast(top.select(CALLEE)), CALLEE)
        .groupBy(CALLEE)
        .agg(F.count_distinct(CALLER).alias("distinct_callers"))
    )
    w = Window.orderBy(F.col("calls").desc(), F.col(CALLEE).asc())
    return top.join(callers, CALLEE, "left").select(
        F.row_number().over(w).cast("int").alias("callee_rank"),
        CALLEE,
        "calls",
        F.coalesce(F.col("distinct_callers"), F.lit(0)).alias("distinct_callers"),
    )


def handset_usage(clean: DataFrame) -> DataFrame:
    """Calls per (caller, IMEI); NULL caller and NULL IMEI are values."""
    return clean.groupBy(CALLER, IMEI).agg(F.count(F.lit(1)).alias("calls"))


def location_usage(clean: DataFrame) -> DataFrame:
    """Calls per (caller, cell); NULL caller and NULL cell are values."""
    return clean.groupBy(CALLER, LOCATION).agg(F.count(F.lit(1)).alias("calls"))


def shared_handsets(clean: DataFrame) -> DataFrame:
    """Handsets used by two or more calling numbers, with the sorted callers.

    Calls are first reduced to distinct ``(imei, caller)`` pairs, so the
    caller list holds one entry per caller however many calls each made.
    """
    pairs = (
        clean.where(F.col(IMEI).isNotNull() & F.col(CALLER).isNotNull())
        .groupBy(IMEI, CALLER)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        pairs.groupBy(IMEI)
        .agg(
            F.count(F.lit(1)).alias("callers"),
            F.sum("_n").cast("long").alias("calls"),
            F.array_sort(F.collect_list(CALLER)).alias("caller_list"),
        )
        .where(F.col("callers") >= 2)
    )


def calls_by_handset_type(clean: DataFrame) -> DataFrame:
    """Handsets, callers and calls per type code (first eight IMEI digits)."""
    return (
        clean.where(F.length(IMEI) == 15)
        .groupBy(F.substring(IMEI, 1, 8).alias("tac"))
        .agg(
            F.count_distinct(IMEI).alias("handsets"),
            F.count_distinct(CALLER).alias("callers"),
            F.count(F.lit(1)).alias("calls"),
        )
    )


def handset_switch_events(clean: DataFrame) -> DataFrame:
    """Days whose most used handset differs from the caller's previous day's.

    The day's handset is the most frequent IMEI, NULL competing as a value
    and ties to the smaller value. Comparing days is a window per caller
    over distinct calling days, which the calendar bounds.
    """
    keys = [CALLER, CALL_DATE]
    counts = _dated(clean).where(F.col(CALLER).isNotNull()).groupBy(*keys, IMEI).agg(F.count(F.lit(1)).alias("_n"))
    daily = rank_values(counts, keys, IMEI, "_n", 1, "_r").select(*keys, IMEI)
    w = Window.partitionBy(CALLER).orderBy(CALL_DATE)
    linked = daily.select(
        CALLER,
        CALL_DATE,
        F.lag(CALL_DATE).over(w).alias("previous_date"),
        F.lag(IMEI).over(w).alias("previous_imei"),
        IMEI,
    )
    return linked.where(F.col("previous_date").isNotNull() & ~F.col(IMEI).eqNullSafe(F.col("previous_imei")))


def unusual_daily_callers(clean: DataFrame, min_days: int = 7, sigmas: int = 3) -> DataFrame:
    """Caller days above the caller's mean daily calls plus ``sigmas`` deviations.

    Uses the population standard deviation over the caller's calling days;
    callers with fewer than ``min_days`` such days are skipped. The test is
    done in exact integer arithmetic, ``n*x - S > sigmas * sqrt(n*Q - S^2)``
    squared (``S`` and ``Q`` the sum and sum of squares over ``n`` days), so
    a day exactly on the threshold is never tipped over by rounding.
    """
    keys = [CALLER, CALL_DATE]
    daily = _dated(clean).where(F.col(CALLER).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("calls"))
    w = Window.partitionBy(CALLER)
    big = "decimal(38,0)"
    x = F.col("calls").cast(big)
    stats = daily.select(
        *keys,
        "calls",
        F.avg("calls").over(w).alias("mean_calls"),
        F.stddev_pop("calls").over(w).alias("sd_calls"),
        F.count(F.lit(1)).over(w).cast(big).alias("_n"),
        F.sum(x).over(w).alias("_s"),
        F.sum(x * x).over(w).alias("_q"),
    )
    lead = F.col("_n") * F.col("calls").cast(big) - F.col("_s")
    spread = F.col("_n") * F.col("_q") - F.col("_s") * F.col("_s")
    above = (lead > 0) & (lead * lead > F.lit(sigmas * sigmas).cast(big) * spread)
    return stats.where((F.col("_n") >= min_days) & above).select(*keys, "calls", "mean_calls", "sd_calls")


def duration_percentiles_by_location(clean: DataFrame, percentiles: tuple[int, ...] = (50, 90)) -> DataFrame:
    """Exact nearest-rank duration percentiles per cell.

    The p-th percentile is the duration at position ``ceil(p/100 * calls)``
    of the cell's sorted durations. Durations are first counted per distinct
    value, so a busy cell is represented by its distinct durations rather
    than all its calls; a running sum over those then locates each position.
    """
    rows = clean.where(F.col(LOCATION).isNotNull() & F.col(DURATION).isNotNull())
    counts = rows.groupBy(LOCATION, DURATION).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(LOCATION).orderBy(DURATION)
    cum = counts.select(
        LOCATION,
        DURATION,
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_upto"),
        F.sum("_n").over(Window.partitionBy(LOCATION)).alias("calls"),
    )
    names = {50: "median_duration"}
    aggs = []
    for p in percentiles:
        pos = F.ceil(F.lit(p) / 100 * F.col("calls"))
        aggs.append(F.min(F.when(F.col("_upto") >= pos, F.col(DURATION))).alias(names.get(p, f"p{p}_duration")))
    return cum.groupBy(LOCATION).agg(F.max("calls").cast("long").alias("calls"), *aggs)


def approx_duration_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of duration per cell.

    ``percentile_approx`` keeps a fixed-size quantile summary per cell that
    merges map-side; its rank error is at most ``calls / accuracy``.
    """
    rows = clean.where(F.col(LOCATION).isNotNull() & F.col(DURATION).isNotNull())
    q = F.percentile_approx(DURATION, [0.5, 0.9], accuracy)
    return rows.groupBy(LOCATION).agg(F.count(F.lit(1)).alias("calls"), q.alias("_q")).select(
        LOCATION, "calls", F.col("_q")[0].alias("approx_median"), F.col("_q")[1].alias("approx_p90")
    )


def approx_distinct_handsets_per_location(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact calls and a HyperLogLog++ estimate of distinct IMEIs per cell."""
    return (
        clean.where(F.col(LOCATION).isNotNull())
        .groupBy(LOCATION)
        .agg(F.count(F.lit(1)).alias("calls"), F.approx_count_distinct(IMEI, rsd).alias("approx_handsets"))
    )


def heavy_hitter_locations(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Cells holding at least ``share`` of all calls with a known cell.

    Per-cell counts come from a map-side combined aggregation and the total
    from a one-row aggregate joined by broadcast, so the counts reported are
    exact, which is within any error allowed for a heavy-hitter estimate.
    """
    rows = clean.where(F.col(LOCATION).isNotNull())
    counts = rows.groupBy(LOCATION).agg(F.count(F.lit(1)).alias("approx_calls"))
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("approx_calls") >= F.lit(share) * F.col("_total"))
        .select(LOCATION, "approx_calls")
    )


def sample_calls_per_file(clean: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each cleaned row independently with probability ``fraction``.

    The draw hashes the row's own values with the seed instead of using a
    per-partition random stream, so the same seed returns the same rows
    however the input is partitioned, and a task re-run after a lost
    executor draws exactly as before. Cleaned rows are distinct, so every
    row gets its own draw.
    """
    draw = F.xxhash64(F.lit(seed), *[F.col(c) for c in clean.columns])
    u = (F.pmod(draw, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)
    return clean.where(u < fraction)


def peak_simultaneous_calls(calls: DataFrame) -> DataFrame:
    """Per cell, the largest number of calls in progress at once and when it was first reached.

    A call lasts from its start until ``call_duration`` seconds later, that
    second excluded; calls without a cell, a start or a positive duration don't
    count. Starts and ends are first netted per cell and second. Days are then
    summed up one after the other, and each day's seconds within the day, so
    that no task sorts more than a day of one cell.
    """
    day = F.to_date(START)
    second = F.date_diff(day, F.lit("1970-01-01").cast("date")).cast("long") * 86400 + F.hour(START) * 3600 + F.minute(START) * 60 + F.second(START)
    timed = calls.where(F.col(LOCATION).isNotNull() & F.col(START).isNotNull() & (F.col(DURATION) > 0)).select(LOCATION, START, second.alias("_from"), DURATION)
    begins = F.struct(F.col("_from").alias("_at"), F.lit(1).alias("_change"), F.col(START).alias("_start"))
    # A call whose end is beyond all numbers never ends.
    ends = F.struct(F.try_add(F.col("_from"), F.col(DURATION)).alias("_at"), F.lit(-1).alias("_change"), F.lit(None).cast("timestamp_ntz").alias("_start"))
    net = (
        timed.select(LOCATION, F.inline(F.array(begins, ends)))
        .where(F.col("_at").isNotNull())
        .groupBy(LOCATION, "_at")
        .agg(F.sum("_change").alias("_change"), F.min("_start").alias("_start"))
        .withColumn("_day", F.floor(F.col("_at") / 86400))
    )
    in_day = Window.partitionBy(LOCATION, "_day").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = net.withColumn("_busy", F.sum("_change").over(in_day)).groupBy(LOCATION, "_day").agg(
        F.sum("_change").alias("_change"), F.max(F.struct("_busy", (-F.col("_at")).alias("_early"), "_start")).alias("_top")
    )
    before = Window.partitionBy(LOCATION).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    peak = F.struct((F.col("_top._busy") + F.coalesce(F.sum("_change").over(before), F.lit(0))).alias("calls"), "_top._early", "_top._start")
    return (
        days.select(LOCATION, peak.alias("_peak"))
        .groupBy(LOCATION)
        .agg(F.max("_peak").alias("_peak"))
        .select(LOCATION, F.col("_peak.calls").alias("peak_calls"), F.col("_peak._start").alias("peak_start"))
    )
