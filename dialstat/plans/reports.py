"""Reports over a data folder, each a function of ``(spark, tables_dir)``.

Every report reads whole tables and builds one lazy DataFrame; nothing is
collected. Reports on calls start from the cleaned calls, so their rules
for duration, IMEI and start time are those of the cleaning job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialstat.operators import calls as calls_ops
from dialstat.operators import contacts, coverage, graph, mobility, months, ownership, profile, reconcile, traffic
from dialstat.plans import catalog
from dialstat.plans.activation import merge_exports
from dialstat.plans.catalog import clean_calls, history, raw_calls

AS_OF = "2024-03-31"


# --- subscriber history -----------------------------------------------------


def real_activation_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First activation date of each number's latest owner."""
    return ownership.real_activation_date(history(spark, tables_dir))


def real_activation_dates_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ownership-start row holding the latest start, repeats included."""
    return ownership.real_activation_date(history(spark, tables_dir), distinct=False)


def real_activation_dates_distinct_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real activation dates after removing exactly repeated history rows."""
    return ownership.real_activation_date(history(spark, tables_dir).dropDuplicates())


def ownership_start_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ownership.ownership_start_flags(history(spark, tables_dir))


def ownership_start_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ownership.ownership_start_ranks(history(spark, tables_dir))


def ownership_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ownership.ownership_runs(history(spark, tables_dir))


def history_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ownership.history_anomalies(history(spark, tables_dir))


def ownership_starts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ownership.ownership_starts_by_month(history(spark, tables_dir))


def active_numbers_on_date(spark: SparkSession, tables_dir: str, day: str = AS_OF) -> DataFrame:
    """Numbers with a plan period covering ``day``, with their real activation date."""
    h = history(spark, tables_dir)
    return ownership.covering_periods(h, day).join(ownership.real_activation_date(h), "phone_number")


def reconcile_activation_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers that change when repeated history rows are removed first, per side."""
    h = history(spark, tables_dir)
    return reconcile.reconcile_sets(ownership.real_activation_date(h), ownership.real_activation_date(h.dropDuplicates()))


# --- calls ------------------------------------------------------------------


def caller_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.caller_profile(clean_calls(spark, tables_dir))


def caller_profiles_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caller profiles per calendar week (Monday start) of the call start time."""
    c = clean_calls(spark, tables_dir).where(F.col("start_time").isNotNull())
    # The Monday on or before the call's date, computed on the date alone.
    c = c.withColumn("week_start", F.next_day(F.date_sub(F.to_date("start_time"), 7), "Mon"))
    return profile.caller_profile(c, group_keys=["week_start"])


def caller_call_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.call_metrics(clean_calls(spark, tables_dir))


def handset_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.handset_usage(clean_calls(spark, tables_dir))


def location_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.location_usage(clean_calls(spark, tables_dir))


def most_used_handset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.most_used_handset(clean_calls(spark, tables_dir))


def top_k_locations(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    return profile.top_k_locations(clean_calls(spark, tables_dir), k)


def daily_active_callers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.daily_active_callers(clean_calls(spark, tables_dir))


def approx_daily_active_callers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.approx_daily_active_callers(clean_calls(spark, tables_dir))


def daily_location_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.daily_location_traffic(clean_calls(spark, tables_dir))


def hourly_call_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.hourly_call_histogram(clean_calls(spark, tables_dir))


def late_arrivals_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.late_arrivals_by_file(clean_calls(spark, tables_dir))


def top_callers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return traffic.top_callers(clean_calls(spark, tables_dir), k)


def top_called_numbers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return traffic.top_called_numbers(clean_calls(spark, tables_dir), k)


def shared_handsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.shared_handsets(clean_calls(spark, tables_dir))


def calls_by_handset_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.calls_by_handset_type(clean_calls(spark, tables_dir))


def handset_switch_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.handset_switch_events(clean_calls(spark, tables_dir))


def unusual_daily_callers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.unusual_daily_callers(clean_calls(spark, tables_dir))


def duration_percentiles_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.duration_percentiles_by_location(clean_calls(spark, tables_dir))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.approx_duration_quantiles(clean_calls(spark, tables_dir))


def approx_distinct_handsets_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.approx_distinct_handsets_per_location(clean_calls(spark, tables_dir))


def approx_top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.heavy_hitter_locations(clean_calls(spark, tables_dir))


def sample_calls_per_file(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    return traffic.sample_calls_per_file(clean_calls(spark, tables_dir), fraction, seed)


def resent_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calls_ops.resent_calls(clean_calls(spark, tables_dir))


def drop_calls_seen_in_earlier_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calls_ops.drop_calls_seen_in_earlier_files(clean_calls(spark, tables_dir))


def call_file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calls_ops.call_file_quality_report(raw_calls(spark, tables_dir), catalog.gathered_by(spark, tables_dir, catalog.CALL_RECORDS))


def imei_form_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calls_ops.imei_form_variants(raw_calls(spark, tables_dir))


def location_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calls_ops.location_spelling_variants(raw_calls(spark, tables_dir))


def caller_number_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calls_ops.caller_number_variants(raw_calls(spark, tables_dir))


def handset_linked_number_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.handset_linked_number_groups(clean_calls(spark, tables_dir))


# --- calls joined with the history -----------------------------------------


def callers_without_subscription(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Callers whose number, as exact text, has no plan history, with their calls."""
    numbers = history(spark, tables_dir).select(F.col("phone_number").alias("from_phone_number")).distinct()
    counts = (
        clean_calls(spark, tables_dir)
        .where(F.col("from_phone_number").isNotNull())
        .groupBy("from_phone_number")
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    return counts.join(numbers, "from_phone_number", "left_anti")


def silent_active_numbers(spark: SparkSession, tables_dir: str, day: str = AS_OF) -> DataFrame:
    """Numbers active on ``day`` that made no call at all."""
    active = active_numbers_on_date(spark, tables_dir, day).select("phone_number", "real_activation_date")
    callers = clean_calls(spark, tables_dir).select(F.col("from_phone_number").alias("phone_number")).distinct()
    return active.join(callers, "phone_number", "left_anti")


def subscriber_profiles(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Caller profiles with the latest owner's activation date and tenure in days."""
    rad = ownership.real_activation_date(history(spark, tables_dir)).withColumnRenamed("phone_number", "from_phone_number")
    p = profile.caller_profile(clean_calls(spark, tables_dir)).join(rad, "from_phone_number", "left")
    return p.withColumn("tenure_days", F.date_diff(F.lit(as_of).cast("date"), F.col("real_activation_date")).cast("int"))


def calls_outside_subscription(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls by a known number on a day none of its plan periods was active."""
    return coverage.calls_outside_periods(clean_calls(spark, tables_dir), history(spark, tables_dir))


def ownership_runs_by_call_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each owner's own calls: every ownership run with the calls made during it."""
    periods = history(spark, tables_dir).unionByName(catalog.table(spark, tables_dir, catalog.SUBSCRIPTION_CHANGES))
    return coverage.runs_with_calls(catalog.clean_calls_of_both_months(spark, tables_dir), periods)


def contact_network_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standing of every number in the call network. Cleaning changes neither number of a call, so raw calls do."""
    return contacts.contact_network_rank(raw_calls(spark, tables_dir))


def contact_circle_closeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each number's contacts call one another."""
    return contacts.contact_circle_closeness(catalog.raw_calls_of_both_months(spark, tables_dir))


def cell_to_cell_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves of callers between cells. They ignore repeated calls, so rows are typed but not de-duplicated."""
    return mobility.cell_to_cell_moves(calls_ops.apply_cleaners(catalog.raw_calls_of_both_months(spark, tables_dir), calls_ops.cleaners()))


# --- models -----------------------------------------------------------------


def caller_segments(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Usage segments of callers from k-means on their call features."""
    from dialstat.operators.models import caller_segments as segments

    return segments(clean_calls(spark, tables_dir), k)


def number_recycling_risk(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Chance that each active number gets a new owner within 90 days."""
    from dialstat.operators.models import number_recycling_risk as risk

    return risk(history(spark, tables_dir), as_of)


def caller_churn_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each caller of the latest month makes no call in the next one."""
    from dialstat.operators.models import caller_churn_risk as risk

    return risk(catalog.clean_calls_of_both_months(spark, tables_dir))


def location_call_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day call count per cell from the daily history of cleaned calls."""
    from dialstat.operators.models import location_call_volume_forecast as forecast

    return forecast(clean_calls(spark, tables_dir))


def recycling_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hand-over of a number to a new owner and the days it rested between owners."""
    return ownership.recycling_gaps(history(spark, tables_dir))


def active_base_by_month(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Numbers with an active plan on each month's last day, up to ``as_of``."""
    return ownership.active_base_by_month(history(spark, tables_dir), as_of)


def export_history_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed history from all monthly exports, the latest export of a period winning."""
    exports = catalog.table(spark, tables_dir, catalog.SUBSCRIPTION_EXPORTS)
    return merge_exports(exports.unionByName(catalog.table(spark, tables_dir, catalog.LATER_EXPORTS)))


def monthly_caller_profile_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How callers' profiles changed between consecutive months."""
    return months.monthly_profile_changes(catalog.clean_calls_of_both_months(spark, tables_dir))


def number_change_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers that were probably replaced by another on the same handset."""
    return months.number_change_candidates(catalog.clean_calls_of_both_months(spark, tables_dir))


def peak_simultaneous_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest moment of every cell, re-sent calls counted once."""
    return traffic.peak_simultaneous_calls(calls_ops.drop_calls_seen_in_earlier_files(clean_calls(spark, tables_dir)))
