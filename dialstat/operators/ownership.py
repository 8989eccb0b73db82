"""Ownership of recycled phone numbers, found from plan-period histories.

A number's plan periods are ordered by start date (NULL first), then end date
(NULL last). A period continues the current ownership only when its start
equals the end of the period just before it; a gap, an overlap, an open
predecessor or a NULL start begins a new owner. The real activation date of a
number is the latest start date of an ownership start.

Skew. One number (a call-centre line, a placeholder) may own a large share of
all rows, so no operator here sorts a number's whole history in one task.
Rows are reduced level by level instead:

* identical rows -> ``(number, start, end, copies)``, combined map-side;
* start-date groups -> ``(number, start)``: their ordering only needs the
  previous group's last end date, and a number has at most one group per
  calendar day, so that window is bounded by the calendar, not by the data;
* inside a start-date group the rows are ordered by end date, again at most
  one entry per calendar day.

Per-row results (flags, ranks, anomalies) are rebuilt from the copy counts
with :func:`dialstat.operators.expand.expand_counts`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialstat.operators.expand import expand_counts

KEY = "phone_number"
START = "activation_date"
END = "deactivation_date"


def _c(name: str) -> Column:
    return F.col(name)


def _int(cond: Column) -> Column:
    return F.coalesce(cond.cast("long"), F.lit(0).cast("long"))


def _neq(a: Column, b: Column) -> Column:
    """``a != b`` where any NULL operand counts as different (a new owner)."""
    return F.coalesce(a != b, F.lit(True))


#: Columns of :func:`start_counts` for the usual history.
START_COUNTS = f"{KEY} string, {START} date, n long, _k long, _z long, _open boolean, _max_end date"


def start_counts(history: DataFrame, key: str = KEY, start: str = START, end: str = END) -> DataFrame:
    """What activation dates take of the periods that start on one date.

    Per ``(key, start)``: ``n`` rows, of which ``_k`` end before they start and
    ``_z`` on the same day, whether one is open, and the last end. Counts of separate sets
    of periods add up to those of all, see :func:`added_counts`.
    """
    a, d = _c(start), _c(end)
    return history.groupBy(key, start).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(_int(d < a)).alias("_k"),
        F.sum(_int(d == a)).alias("_z"),
        F.max(d.isNull()).alias("_open"),
        F.max(d).alias("_max_end"),
    )


def added_counts(counts: DataFrame, key: str = KEY, start: str = START) -> DataFrame:
    """One row per ``(key, start)`` of several, as if their periods had been counted together."""
    return counts.groupBy(key, start).agg(
        *[F.sum(c).alias(c) for c in ("n", "_k", "_z")], F.max("_open").alias("_open"), F.max("_max_end").alias("_max_end")
    )


def start_groups(history: DataFrame, key: str = KEY, start: str = START, end: str = END) -> DataFrame:
    """One row per ``(key, start)`` with what ordering across groups needs.

    Columns: ``key, start, n`` (rows), ``last_end`` (end date of the group's
    last row: NULL when any end is NULL, else the largest), ``first_continues``
    (the group's first row continues the previous group's last row),
    ``starts`` (ownership-start rows in the group), ``starts_before`` (start
    rows in earlier groups of the number), ``key_starts`` (all start rows of
    the number) and ``has_prev`` (an earlier group exists).
    """
    return _ordered_counts(start_counts(history, key, start, end), key, start)


def _ordered_counts(counts: DataFrame, key: str, start: str) -> DataFrame:
    return _order_groups(counts, key, start, inner_continues=_inner_continues(_c(start)))


def _inner_continues(a: Column) -> Column:
    # Rows after the first one continue exactly when the row before them is a
    # zero-length period (end == start). Those sort after the inverted rows and
    # before the rest, so every zero-length row but a final one is followed by
    # a continuation.
    z, k, n = _c("_z"), _c("_k"), _c("n")
    return F.when(a.isNull(), F.lit(0)).otherwise(z - F.when((z > 0) & (k + z == n), 1).otherwise(0))


def _order_groups(g: DataFrame, key: str, start: str, inner_continues: Column) -> DataFrame:
    a = _c(start)
    w = Window.partitionBy(key).orderBy(a.asc_nulls_first())
    last_end = F.when(~_c("_open"), _c("_max_end"))
    prev_last = F.lag(last_end).over(w)
    has_prev = F.lag(F.lit(True)).over(w).isNotNull()
    out = g.withColumn("last_end", last_end).withColumn("_prev_last", prev_last).withColumn("has_prev", has_prev)
    first_continues = F.coalesce(a == _c("_prev_last"), F.lit(False))
    out = out.withColumn("first_continues", first_continues).withColumn(
        "starts", (_c("n") - inner_continues - first_continues.cast("long")).cast("long")
    )
    before = Window.partitionBy(key).orderBy(a.asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(key)
    return out.withColumn("starts_before", F.coalesce(F.sum("starts").over(before), F.lit(0)).cast("long")).withColumn(
        "key_starts", F.sum("starts").over(whole).cast("long")
    )


def real_activation_date(
    history: DataFrame,
    key: str = KEY,
    start: str = START,
    end: str = END,
    distinct: bool = True,
    out: str = "real_activation_date",
) -> DataFrame:
    """First activation date of each number's latest owner.

    With ``distinct`` (the default) the result has one row per number. Without
    it, every ownership-start row holding the latest start survives, so a
    repeated winning row appears as often as it starts an ownership; a number
    whose start rows all lack a date yields one NULL row per start row.
    The input is used as given: repeated rows are not removed first.
    """
    return activation_of_counts(start_counts(history, key, start, end), key, start, distinct, out)


def activation_of_counts(
    counts: DataFrame, key: str = KEY, start: str = START, distinct: bool = True, out: str = "real_activation_date"
) -> DataFrame:
    """:func:`real_activation_date` from the output of :func:`start_counts`."""
    g = _ordered_counts(counts, key, start)
    a = _c(start)
    winning = (_c("starts") > 0) & a.isNotNull()
    per_key = g.groupBy(key).agg(
        F.max(F.when(winning, a)).alias(out),
        F.max_by(_c("starts"), F.when(winning, a)).alias("_win_starts"),
        F.sum(F.when(a.isNull(), _c("n")).otherwise(0)).alias("_null_starts"),
    )
    if distinct:
        return per_key.select(key, out)
    counted = per_key.select(key, out, F.coalesce(_c("_win_starts"), _c("_null_starts")).alias("_copies"))
    return expand_counts(counted, "_copies")


def period_transitions(history: DataFrame, key: str = KEY, start: str = START, end: str = END) -> DataFrame:
    """One row per distinct period ``(key, start, end)`` with how it links.

    Columns added: ``copies``; ``prev_end`` (end date of the row just before
    the first copy) and ``has_prev`` (such a row exists); ``first_is_start``
    (the first copy starts an ownership); ``rest_are_start`` (every further
    copy starts one: its predecessor is its own twin, so only a zero-length
    twin continues); ``starts`` (start rows among the copies);
    ``starts_before`` (start rows before this period in the number's order)
    and ``key_starts`` (start rows of the whole number).
    """
    a, d = _c(start), _c(end)
    triples = history.groupBy(key, start, end).agg(F.count(F.lit(1)).alias("copies"))
    w = Window.partitionBy(key, start).orderBy(d.asc_nulls_last())
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    rest_are_start = _neq(a, d)
    t = (
        triples.withColumn("_first_in_group", F.lag(F.lit(False)).over(w).isNull())
        .withColumn("_prev_in_group", F.lag(d).over(w))
        .withColumn("rest_are_start", rest_are_start)
    )
    # Start rows of this period not counting the first copy of the group's
    # first period, whose status depends on the previous start-date group.
    inner = _int(~_c("_first_in_group") & _neq(a, _c("_prev_in_group"))) + (_c("copies") - 1) * _int(_c("rest_are_start"))
    t = t.withColumn("_inner", inner).withColumn("_inner_before", F.coalesce(F.sum("_inner").over(before), F.lit(0)))
    g = t.groupBy(key, start).agg(
        F.sum("copies").alias("n"),
        F.max(d.isNull()).alias("_open"),
        F.max(d).alias("_max_end"),
        F.sum("_inner").alias("_inner_starts"),
    )
    g = _order_groups(g, key, start, inner_continues=_c("n") - _c("_inner_starts") - 1).select(
        key, start, F.col("_prev_last").alias("_group_prev"), F.col("has_prev").alias("_group_has_prev"),
        "first_continues", "starts_before", "key_starts",
    )
    # Null-safe keys: a NULL number or start date forms its own group.
    j = t.alias("t").join(
        g.alias("g"),
        (F.col(f"t.{key}").eqNullSafe(F.col(f"g.{key}"))) & (F.col(f"t.{start}").eqNullSafe(F.col(f"g.{start}"))),
    )
    first = F.col("t._first_in_group")
    prev_end = F.when(first, F.col("g._group_prev")).otherwise(F.col("t._prev_in_group"))
    first_is_start = F.when(first, ~F.col("g.first_continues")).otherwise(_neq(F.col(f"t.{start}"), F.col("t._prev_in_group")))
    starts_before = F.col("g.starts_before") + F.col("t._inner_before") + F.when(first, 0).otherwise(_int(~F.col("g.first_continues")))
    return j.select(
        F.col(f"t.{key}").alias(key),
        F.col(f"t.{start}").alias(start),
        F.col(f"t.{end}").alias(end),
        F.col("t.copies").alias("copies"),
        prev_end.alias("prev_end"),
        (~first | F.col("g._group_has_prev")).alias("has_prev"),
        first_is_start.alias("first_is_start"),
        F.col("t.rest_are_start").alias("rest_are_start"),
        (_int(first_is_start) + (F.col("t.copies") - 1) * _int(F.col("t.rest_are_start"))).alias("starts"),
        starts_before.cast("long").alias("starts_before"),
        F.col("g.key_starts").alias("key_starts"),
    )


def _row_kinds(pt: DataFrame, start: str, end: str) -> DataFrame:
    """Split each period into its first copy and its further copies.

    Every further copy follows its own twin, so its previous end is its own
    end date. Columns: ``prev_end``, ``has_prev``, ``is_start``, ``repeated``
    and ``copies`` (how many rows of this kind).
    """
    kinds = F.array(
        F.struct(
            F.col("prev_end").alias("k_prev"),
            F.col("has_prev").alias("k_has_prev"),
            F.col("first_is_start").alias("k_start"),
            F.lit(False).alias("k_repeated"),
            F.lit(1).cast("long").alias("k_copies"),
        ),
        F.struct(
            F.col(end).alias("k_prev"),
            F.lit(True).alias("k_has_prev"),
            F.col("rest_are_start").alias("k_start"),
            F.lit(True).alias("k_repeated"),
            (F.col("copies") - 1).alias("k_copies"),
        ),
    )
    return pt.select("*", F.explode(kinds).alias("_k")).select(
        *[c for c in pt.columns if c not in ("prev_end", "has_prev", "copies")],
        F.col("_k.k_prev").alias("prev_end"),
        F.col("_k.k_has_prev").alias("has_prev"),
        F.col("_k.k_start").alias("is_start"),
        F.col("_k.k_repeated").alias("repeated"),
        F.col("_k.k_copies").alias("copies"),
    ).where(F.col("copies") > 0)


def ownership_start_flags(history: DataFrame, key: str = KEY, start: str = START, end: str = END) -> DataFrame:
    """Every history row with the previous row's end date and its start flag.

    The result is a bag with one row per input row, repeats kept.
    """
    rows = _row_kinds(period_transitions(history, key, start, end), start, end)
    return expand_counts(
        rows.select(
            key, start, end,
            F.col("prev_end").alias("previous_deactivation_date"),
            F.col("is_start").alias("is_ownership_start"),
            "copies",
        ),
        "copies",
    )


def ownership_start_ranks(history: DataFrame, key: str = KEY, start: str = START, end: str = END) -> DataFrame:
    """Each ownership-start row ranked newest first; equal starts share a rank.

    ``start_rank`` is 1 plus the number of the number's start rows with a
    strictly later start date. Rows without a start date rank after every
    dated row and share one rank.
    """
    pt = period_transitions(history, key, start, end)
    # Start rows in later start-date groups = all start rows minus those in this
    # and earlier groups; the group-level count comes from a window over
    # distinct start dates only.
    w = Window.partitionBy(key, start)
    ranked = pt.withColumn("_group_starts", F.sum("starts").over(w)).withColumn(
        "_group_before", F.min("starts_before").over(w)
    )
    ranked = ranked.withColumn(
        "start_rank", (F.lit(1) + F.col("key_starts") - F.col("_group_before") - F.col("_group_starts")).cast("int")
    )
    # The in-group minimum of starts_before belongs to the group's first period,
    # and the first period's own starts are counted in _group_starts.
    return expand_counts(ranked.select(key, start, end, "start_rank", F.col("starts").alias("_n")), "_n")


def history_anomalies(history: DataFrame, key: str = KEY, start: str = START, end: str = END) -> DataFrame:
    """History rows that break clean-history assumptions, with one flag each.

    Flags: ``null_start``; ``inverted`` (ends before it starts);
    ``zero_length``; ``overlap`` (starts before the previous row ends);
    ``after_open`` (the previous row is still open); ``repeated`` (the
    previous row is identical). Only rows with a flag are returned, as a bag.
    """
    a, d = _c(start), _c(end)
    rows = _row_kinds(period_transitions(history, key, start, end), start, end)
    prev = _c("prev_end")
    flags = {
        "null_start": a.isNull(),
        "inverted": F.coalesce(d < a, F.lit(False)),
        "zero_length": F.coalesce(d == a, F.lit(False)),
        "overlap": F.coalesce(a < prev, F.lit(False)),
        "after_open": _c("has_prev") & prev.isNull(),
        "repeated": _c("repeated"),
    }
    flagged = rows.select(key, start, end, *[v.alias(k) for k, v in flags.items()], "copies")
    any_flag = F.lit(False)
    for k in flags:
        any_flag = any_flag | F.col(k)
    return expand_counts(flagged.where(any_flag), "copies")


def ownership_runs(history: DataFrame, key: str = KEY, start: str = START, end: str = END) -> DataFrame:
    """One row per ownership run: its number, first start, last end and length.

    A start row opens a run and the following non-start rows join it.
    ``run_number`` counts runs from 1 in history order, ``run_end`` is the end
    date of the run's last row, ``periods`` counts its rows (repeats
    included) and ``is_latest`` marks the number's last run.
    """
    pt = period_transitions(history, key, start, end)
    c, f, r = _c("copies"), _c("first_is_start"), _c("rest_are_start")
    s_before, s_after = _c("starts_before"), _c("starts_before") + _c("starts")
    # Runs made of a single copy: every copy but the last one, when further
    # copies start runs of their own (runs s_before+1 .. s_after-1).
    singles = pt.where(r & (c > 1)).select(
        key,
        "starts_before",
        (_c("starts") - 1).alias("_n"),
        F.col(start).alias("run_start"),
        F.col(end).alias("run_end"),
        "key_starts",
    )
    singles = expand_counts(singles, "_n", index_col="_i").select(
        key,
        (_c("starts_before") + _c("_i")).alias("run_number"),
        "run_start",
        "run_end",
        F.lit(1).cast("long").alias("periods"),
        "key_starts",
    )
    # Rows that belong to a run spanning further periods: (run, opener?, rows).
    pieces = F.array(
        # the last copy (or all copies of a zero-length twin set) joins run s_after
        F.struct(
            s_after.alias("run"),
            F.when(c == 1, f).when(r, F.lit(True)).otherwise(f).alias("opener"),
            F.when(r, F.lit(1)).otherwise(c).cast("long").alias("rows"),
        ),
        # the first copy continues the previous run when later copies start new ones
        F.struct(
            s_before.alias("run"),
            F.lit(False).alias("opener"),
            F.when(r & (c > 1) & ~f, 1).otherwise(0).cast("long").alias("rows"),
        ),
    )
    order = F.struct(
        F.col(start).isNotNull(), F.coalesce(F.col(start), F.lit("0001-01-01").cast("date")),
        F.col(end).isNull(), F.coalesce(F.col(end), F.lit("0001-01-01").cast("date")),
    )
    contrib = pt.select(key, start, end, "key_starts", order.alias("_order"), F.explode(pieces).alias("_p")).where(
        F.col("_p.rows") > 0
    )
    runs = contrib.groupBy(key, F.col("_p.run").alias("run_number")).agg(
        F.max(F.when(F.col("_p.opener"), F.struct(F.lit(1).alias("o"), F.col(start).alias("a")))).getField("a").alias("run_start"),
        F.max_by(F.col(end), F.col("_order")).alias("run_end"),
        F.sum("_p.rows").alias("periods"),
        F.max("key_starts").alias("key_starts"),
    )
    both = runs.unionByName(singles)
    return both.select(
        key,
        F.col("run_number").cast("int").alias("run_number"),
        "run_start",
        "run_end",
        F.col("periods").cast("long").alias("periods"),
        (F.col("run_number") == F.col("key_starts")).alias("is_latest"),
    )


def ownership_starts_by_month(history: DataFrame, key: str = KEY, start: str = START, end: str = END) -> DataFrame:
    """New ownerships per month, and how many reuse a number that had an owner.

    A new ownership is a distinct ``(number, start date)`` among start rows
    with a date; it reuses the number when the number has a start row that is
    earlier or undated.
    """
    g = start_groups(history, key, start, end)
    pairs = g.where((_c("starts") > 0) & _c(start).isNotNull())
    return (
        pairs.groupBy(F.trunc(_c(start), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_owners"), F.count_if(_c("starts_before") > 0).alias("recycled"))
    )


def covering_periods(history: DataFrame, day: str, key: str = KEY, start: str = START, end: str = END) -> DataFrame:
    """Numbers with a period active on ``day`` and how many periods cover it.

    A period covers the day when it started on or before it and ends after
    it (or is open). Undated and inverted periods never cover.
    """
    x = F.lit(day).cast("date")
    covers = (_c(start) <= x) & (_c(end).isNull() | (x < _c(end)))
    return history.where(covers).groupBy(key).agg(F.count(F.lit(1)).alias("covering_periods"))


def recycling_gaps(history: DataFrame, key: str = KEY, start: str = START, end: str = END) -> DataFrame:
    """Every hand-over of a number from one owner to the next, with the rest period.

    One row per ownership run followed by another run: the run's number,
    its end date, the next owner's start and ``gap_days`` between them
    (negative when the next owner started before the run ended, NULL when
    the run was still open). Each run is listed under its own number and under
    that of the run before, so one aggregation pairs it with its successor.
    """
    none = F.lit(None).cast("date")
    own = F.struct("run_number", F.col("run_end"), none.alias("next_start"))
    before = F.struct((F.col("run_number") - 1).alias("run_number"), none.alias("run_end"), F.col("run_start").alias("next_start"))
    paired = (
        ownership_runs(history, key, start, end)
        .where(F.col(key).isNotNull())
        .select(key, F.inline(F.array(own, before)))
        .groupBy(key, "run_number")
        .agg(F.max("run_end").alias("run_end"), F.max("next_start").alias("next_start"), F.count(F.lit(1)).alias("_n"))
        .where("run_number >= 1 and _n = 2")
    )
    return paired.select(
        key,
        "run_number",
        "run_end",
        "next_start",
        F.date_diff(F.col("next_start"), F.col("run_end")).alias("gap_days"),
    )


def active_base_by_month(history: DataFrame, as_of: str, key: str = KEY, start: str = START, end: str = END) -> DataFrame:
    """Numbers holding an active plan on each month's last day, up to ``as_of``.

    A period is active on a day when it started on or before it and ends
    after it (or is open). Each period is expanded into the month ends it
    covers (a bounded count: the months of its own length, capped at
    ``as_of``), then distinct numbers are counted per month end with a
    map-side combined aggregation. Undated and inverted periods cover none.
    """
    # The last month end that is not after the day.
    cap = F.date_sub(F.trunc(F.date_add(F.lit(as_of).cast("date"), 1), "month"), 1)
    first = F.trunc(F.col(start), "month")
    last = F.trunc(F.least(cap, F.coalesce(F.date_sub(F.col(end), 1), cap)), "month")
    months = (
        history.where(F.col(start).isNotNull() & (F.col(start) <= cap))
        .where(first <= last)
        .select(key, start, end, F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("_m"))
        .select(key, start, end, F.last_day("_m").alias("month_end"))
    )
    covered = months.where(
        (F.col(start) <= F.col("month_end")) & (F.col(end).isNull() | (F.col("month_end") < F.col(end)))
    )
    return covered.groupBy("month_end").agg(F.count_distinct(key).alias("active_numbers"))
