"""Independent SQL statements of what the reports return, for DuckDB.

Each constant restates a report's definition in plain SQL over the raw tables
``subscriptions``, ``subscription_exports`` and ``call_records``. They are
written the slow, direct way (a window over every row of a number, a join
of every call with its periods) so that they share no logic with the Spark
plans they check. Tests run both and compare the results as bags.
"""

from __future__ import annotations

# Cleaned calls: typed start time, digit-only duration and IMEI, per-file distinct rows.
CLEAN_CALLS_SQL = r"""
SELECT DISTINCT from_phone_number, to_phone_number,
       CASE WHEN regexp_full_match(start_time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}')
            THEN try_strptime(start_time, '%d/%m/%Y %H:%M:%S') END AS start_time,
       try_cast(nullif(regexp_replace(call_duration, '[^0-9]', '', 'g'), '') AS BIGINT) AS call_duration,
       nullif(regexp_extract(regexp_replace(imei, '[^0-9]', '', 'g'), '^0*([0-9]+)$', 1), '') AS imei,
       location, source_file
FROM call_records
"""

_WITH_CLEAN = f"WITH clean AS ({CLEAN_CALLS_SQL})"

# Start flags over every history row of a number, in history order.
_FLAGS = """
flags AS (
  SELECT phone_number, activation_date, deactivation_date,
         lag(deactivation_date) OVER w AS previous_deactivation_date,
         coalesce(activation_date <> lag(deactivation_date) OVER w, true) AS is_start,
         row_number() OVER w AS pos
  FROM {src}
  WINDOW w AS (PARTITION BY phone_number
               ORDER BY activation_date ASC NULLS FIRST, deactivation_date ASC NULLS LAST))
"""

_ACTIVATION = """
SELECT phone_number, max(activation_date) FILTER (WHERE is_start) AS real_activation_date
FROM flags GROUP BY phone_number
"""

# Real activation date per number: latest dated ownership start.
REAL_ACTIVATION_DATE_SQL = "WITH " + _FLAGS.format(src="subscriptions") + _ACTIVATION

# Real activation date after removing exactly repeated history rows.
REAL_ACTIVATION_DATE_DISTINCT_INPUT_SQL = (
    "WITH " + _FLAGS.format(src="(SELECT DISTINCT * FROM subscriptions)") + _ACTIVATION
)

# Every start row holding the latest start, repeats kept.
REAL_ACTIVATION_DATE_WITH_TIES_SQL = "WITH " + _FLAGS.format(src="subscriptions") + """,
best AS (SELECT phone_number, max(activation_date) FILTER (WHERE is_start) AS b FROM flags GROUP BY 1)
SELECT f.phone_number, f.activation_date AS real_activation_date
FROM flags f JOIN best USING (phone_number)
WHERE f.is_start AND (f.activation_date = best.b OR best.b IS NULL)
"""

# Each history row with the previous row's end date and its start flag.
OWNERSHIP_START_FLAGS_SQL = "WITH " + _FLAGS.format(src="subscriptions") + """
SELECT phone_number, activation_date, deactivation_date, previous_deactivation_date,
       is_start AS is_ownership_start
FROM flags
"""

# Start rows ranked newest first, ties sharing a rank, undated last.
OWNERSHIP_START_RANKS_SQL = "WITH " + _FLAGS.format(src="subscriptions") + """
SELECT phone_number, activation_date, deactivation_date,
       CAST(rank() OVER (PARTITION BY phone_number ORDER BY activation_date DESC NULLS LAST) AS INTEGER) AS start_rank
FROM flags WHERE is_start
"""

# Ownership runs: consecutive rows from one start row to the next.
OWNERSHIP_RUNS_SQL = "WITH " + _FLAGS.format(src="subscriptions") + """,
numbered AS (
  SELECT *, sum(CASE WHEN is_start THEN 1 ELSE 0 END)
            OVER (PARTITION BY phone_number ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run_number
  FROM flags),
runs AS (
  SELECT phone_number, CAST(run_number AS INTEGER) AS run_number,
         max(activation_date) FILTER (WHERE is_start) AS run_start,
         (list(deactivation_date ORDER BY pos DESC))[1] AS run_end,
         count(*) AS periods
  FROM numbered GROUP BY 1, 2)
SELECT *, run_number = max(run_number) OVER (PARTITION BY phone_number) AS is_latest FROM runs
"""

# Hand-overs between consecutive ownership runs and the days between them.
RECYCLING_GAPS_SQL = "WITH runs_all AS (" + OWNERSHIP_RUNS_SQL + """)
SELECT a.phone_number, a.run_number, a.run_end, b.run_start AS next_start,
       CAST(b.run_start - a.run_end AS INTEGER) AS gap_days
FROM runs_all a JOIN runs_all b ON a.phone_number = b.phone_number AND b.run_number = a.run_number + 1
"""

# Numbers with a period covering each month end up to 2024-03-31.
ACTIVE_BASE_BY_MONTH_SQL = """
WITH m AS (
  SELECT CAST(last_day(CAST(d AS DATE)) AS DATE) AS month_end
  FROM range((SELECT date_trunc('month', min(activation_date)) FROM subscriptions),
             DATE '2024-03-01' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(d))
SELECT m.month_end, count(DISTINCT s.phone_number) AS active_numbers
FROM m JOIN subscriptions s
  ON s.activation_date <= m.month_end AND (s.deactivation_date IS NULL OR m.month_end < s.deactivation_date)
GROUP BY 1
"""

# History rows breaking clean-history assumptions, with their flags.
HISTORY_ANOMALIES_SQL = """
WITH o AS (
  SELECT *, lag(deactivation_date) OVER w AS pd, lag(activation_date) OVER w AS pa,
         row_number() OVER w AS pos
  FROM subscriptions
  WINDOW w AS (PARTITION BY phone_number
               ORDER BY activation_date ASC NULLS FIRST, deactivation_date ASC NULLS LAST)),
f AS (
  SELECT phone_number, activation_date, deactivation_date,
         activation_date IS NULL AS null_start,
         coalesce(deactivation_date < activation_date, false) AS inverted,
         coalesce(deactivation_date = activation_date, false) AS zero_length,
         coalesce(activation_date < pd, false) AS overlap,
         pos > 1 AND pd IS NULL AS after_open,
         pos > 1 AND pa IS NOT DISTINCT FROM activation_date
                 AND pd IS NOT DISTINCT FROM deactivation_date AS repeated
  FROM o)
SELECT * FROM f WHERE null_start OR inverted OR zero_length OR overlap OR after_open OR repeated
"""

# New ownerships per month and those reusing a number.
OWNERSHIP_STARTS_BY_MONTH_SQL = "WITH " + _FLAGS.format(src="subscriptions") + """,
pairs AS (SELECT DISTINCT phone_number, activation_date FROM flags
          WHERE is_start AND activation_date IS NOT NULL),
tagged AS (
  SELECT p.*, EXISTS (SELECT 1 FROM flags f WHERE f.phone_number = p.phone_number AND f.is_start
                        AND (f.activation_date IS NULL OR f.activation_date < p.activation_date)) AS rec
  FROM pairs p)
SELECT CAST(date_trunc('month', activation_date) AS DATE) AS month, count(*) AS new_owners,
       count(*) FILTER (WHERE rec) AS recycled
FROM tagged GROUP BY 1
"""

_COVERING = """
covering AS (
  SELECT phone_number, count(*) AS covering_periods FROM subscriptions
  WHERE activation_date <= DATE '2024-03-31'
    AND (deactivation_date IS NULL OR DATE '2024-03-31' < deactivation_date)
  GROUP BY 1),
rad AS (""" + _ACTIVATION + ")"

# Numbers active on 2024-03-31 with their real activation date.
ACTIVE_NUMBERS_ON_DATE_SQL = "WITH " + _FLAGS.format(src="subscriptions") + "," + _COVERING + """
SELECT phone_number, covering_periods, real_activation_date FROM covering JOIN rad USING (phone_number)
"""

# Answers that differ between raw and de-duplicated history, per side.
RECONCILE_ACTIVATION_DEDUP_SQL = f"""
WITH a AS ({REAL_ACTIVATION_DATE_SQL}), e AS ({REAL_ACTIVATION_DATE_DISTINCT_INPUT_SQL})
SELECT 'actual_only' AS side, * FROM (SELECT * FROM a EXCEPT SELECT * FROM e)
UNION ALL
SELECT 'expected_only' AS side, * FROM (SELECT * FROM e EXCEPT SELECT * FROM a)
"""

# Strict ISO dates of the text exports.
_ISO = "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
_TYPED_EXPORTS = f"""
SELECT export_file, phone_number,
       {_ISO.format(c="activation_date")} AS activation_date,
       {_ISO.format(c="deactivation_date")} AS deactivation_date
FROM subscription_exports
"""

# Export rows with typed dates, none dropped.
PARSE_SUBSCRIPTION_EXPORTS_SQL = _TYPED_EXPORTS

# Real activation dates of the exports, numbers kept as written.
ACTIVATION_JOB_FROM_EXPORTS_SQL = "WITH " + _FLAGS.format(src=f"({_TYPED_EXPORTS})") + _ACTIVATION

# Export rows rejected for an unusable number or date, with the first reason.
VALIDATE_SUBSCRIPTION_EXPORTS_SQL = f"""
WITH r AS (
  SELECT *, CASE
    WHEN NOT coalesce(regexp_full_match(phone_number, '0[0-9]{{9}}'), false) THEN 'bad_phone_number'
    WHEN ({_ISO.format(c="activation_date")}) IS NULL THEN 'bad_activation_date'
    WHEN NOT (deactivation_date IS NULL OR deactivation_date IN ('', 'NULL'))
         AND ({_ISO.format(c="deactivation_date")}) IS NULL THEN 'bad_deactivation_date'
  END AS reason
  FROM subscription_exports)
SELECT * FROM r WHERE reason IS NOT NULL
"""

# The activation result written twice in append mode.
WRITE_ACTIVATIONS_WITH_MODE_SQL = f"""
SELECT * FROM ({REAL_ACTIVATION_DATE_SQL}) UNION ALL SELECT * FROM ({REAL_ACTIVATION_DATE_SQL})
"""

# --- calls -------------------------------------------------------------------

_METRICS = """
count(*) AS number_of_call,
CAST(sum(call_duration) AS BIGINT) AS total_call_duration,
count(*) FILTER (WHERE hour(start_time) BETWEEN 8 AND 17) AS call_in_working_hour
"""


def _profile(keys: str, src: str) -> str:
    """Caller profile per (keys, caller), from three separately ranked parts."""
    k = f"{keys}, from_phone_number" if keys else "from_phone_number"
    n = len(k.split(","))
    g = ", ".join(str(i + 1) for i in range(n))
    g1 = ", ".join(str(i + 1) for i in range(n + 1))
    return f"""
m AS (SELECT {k}, {_METRICS} FROM {src} WHERE from_phone_number IS NOT NULL GROUP BY {g}),
ic AS (SELECT {k}, imei, count(*) AS n FROM {src} WHERE from_phone_number IS NOT NULL GROUP BY {g1}),
i AS (SELECT *, row_number() OVER (PARTITION BY {k} ORDER BY n DESC, imei ASC NULLS LAST) AS r FROM ic),
lc AS (SELECT {k}, location, count(*) AS n FROM {src} WHERE from_phone_number IS NOT NULL GROUP BY {g1}),
l AS (SELECT *, row_number() OVER (PARTITION BY {k} ORDER BY n DESC, location ASC NULLS LAST) AS r FROM lc),
l2 AS (SELECT {k}, coalesce(list(location ORDER BY r) FILTER (WHERE r <= 2 AND location IS NOT NULL),
                            CAST([] AS VARCHAR[])) AS most_location
       FROM l GROUP BY {g})
SELECT m.*, i.imei AS most_imei, l2.most_location
FROM m JOIN i USING ({k}) JOIN l2 USING ({k}) WHERE i.r = 1
"""


CLEAN_CALL_RECORDS_SQL = CLEAN_CALLS_SQL

# Per-caller metrics, NULL callers one group.
CALLER_CALL_METRICS_SQL = _WITH_CLEAN + f"SELECT from_phone_number, {_METRICS} FROM clean GROUP BY 1"

# Caller profile over all cleaned calls.
CALLER_PROFILE_SQL = _WITH_CLEAN + "," + _profile("", "clean")

# Caller profile per Monday-started week of the start time.
CALLER_PROFILE_BY_WEEK_SQL = (
    _WITH_CLEAN
    + ", wk AS (SELECT *, CAST(date_trunc('week', start_time) AS DATE) AS week_start FROM clean WHERE start_time IS NOT NULL),"
    + _profile("week_start", "wk")
)

_BATCH = r"CAST(strptime(regexp_extract(source_file, '(\d{8})\.csv$', 1), '%Y%m%d') AS DATE)"

# Caller profile per batch day of the delivering file.
DAILY_CALL_JOB_SQL = (
    _WITH_CLEAN + f", bd AS (SELECT *, {_BATCH} AS batch_date FROM clean)," + _profile("batch_date", "bd")
)

# Caller profile of the batch day 2024-03-15 only.
REPROCESS_CALL_DAY_SQL = (
    _WITH_CLEAN
    + f", bd AS (SELECT *, {_BATCH} AS batch_date FROM clean WHERE {_BATCH} = DATE '2024-03-15'),"
    + _profile("batch_date", "bd")
)

HANDSET_USAGE_SQL = _WITH_CLEAN + "SELECT from_phone_number, imei, count(*) AS calls FROM clean GROUP BY 1, 2"

LOCATION_USAGE_SQL = _WITH_CLEAN + "SELECT from_phone_number, location, count(*) AS calls FROM clean GROUP BY 1, 2"

# Most frequent IMEI per caller, NULL competing, ties to the smaller value.
MOST_USED_HANDSET_SQL = _WITH_CLEAN + """
, c AS (SELECT from_phone_number, imei, count(*) AS imei_calls,
               row_number() OVER (PARTITION BY from_phone_number ORDER BY count(*) DESC, imei ASC NULLS LAST) AS r
        FROM clean WHERE from_phone_number IS NOT NULL GROUP BY 1, 2)
SELECT from_phone_number, imei AS most_imei, imei_calls FROM c WHERE r = 1
"""

# Two most frequent cells per caller as ranked rows.
TOP_K_LOCATIONS_SQL = _WITH_CLEAN + """
, c AS (SELECT from_phone_number, location, count(*) AS calls,
               row_number() OVER (PARTITION BY from_phone_number ORDER BY count(*) DESC, location ASC NULLS LAST) AS r
        FROM clean WHERE from_phone_number IS NOT NULL GROUP BY 1, 2)
SELECT from_phone_number, CAST(r AS INTEGER) AS location_rank, location, calls FROM c WHERE r <= 2
"""

DAILY_ACTIVE_CALLERS_SQL = _WITH_CLEAN + """
SELECT CAST(start_time AS DATE) AS call_date, count(DISTINCT from_phone_number) AS active_callers, count(*) AS calls
FROM clean WHERE start_time IS NOT NULL GROUP BY 1
"""

DAILY_LOCATION_TRAFFIC_SQL = _WITH_CLEAN + """
SELECT CAST(start_time AS DATE) AS call_date, location, count(*) AS calls,
       CAST(sum(call_duration) AS BIGINT) AS total_duration, count(DISTINCT from_phone_number) AS distinct_callers
FROM clean WHERE start_time IS NOT NULL GROUP BY 1, 2
"""

HOURLY_CALL_HISTOGRAM_SQL = _WITH_CLEAN + """
SELECT CAST(hour(start_time) AS INTEGER) AS call_hour, count(*) AS calls, avg(call_duration) AS mean_duration,
       hour(start_time) BETWEEN 8 AND 17 AS is_working_hour
FROM clean WHERE start_time IS NOT NULL GROUP BY 1, 4
"""

LATE_ARRIVALS_BY_FILE_SQL = _WITH_CLEAN + f"""
SELECT source_file, CAST(start_time AS DATE) AS call_date,
       CAST({_BATCH} - CAST(start_time AS DATE) AS INTEGER) AS lag_days, count(*) AS calls
FROM clean WHERE start_time IS NOT NULL AND CAST(start_time AS DATE) <> {_BATCH} GROUP BY 1, 2, 3
"""

TOP_CALLERS_SQL = _WITH_CLEAN + """
, c AS (SELECT from_phone_number, count(*) AS calls FROM clean WHERE from_phone_number IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY calls DESC, from_phone_number) AS INTEGER) AS caller_rank, from_phone_number, calls
FROM c QUALIFY caller_rank <= 10
"""

TOP_CALLED_NUMBERS_SQL = _WITH_CLEAN + """
, c AS (SELECT to_phone_number, count(*) AS calls, count(DISTINCT from_phone_number) AS distinct_callers
        FROM clean WHERE to_phone_number IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY calls DESC, to_phone_number) AS INTEGER) AS callee_rank, to_phone_number, calls,
       distinct_callers
FROM c QUALIFY callee_rank <= 10
"""

SHARED_HANDSETS_SQL = _WITH_CLEAN + """
SELECT imei, count(DISTINCT from_phone_number) AS callers, count(*) AS calls,
       list(DISTINCT from_phone_number ORDER BY from_phone_number) AS caller_list
FROM clean WHERE imei IS NOT NULL AND from_phone_number IS NOT NULL GROUP BY 1 HAVING count(DISTINCT from_phone_number) >= 2
"""

CALLS_BY_HANDSET_TYPE_SQL = _WITH_CLEAN + """
SELECT substr(imei, 1, 8) AS tac, count(DISTINCT imei) AS handsets, count(DISTINCT from_phone_number) AS callers,
       count(*) AS calls
FROM clean WHERE length(imei) = 15 GROUP BY 1
"""

HANDSET_SWITCH_EVENTS_SQL = _WITH_CLEAN + """
, d AS (SELECT from_phone_number, CAST(start_time AS DATE) AS call_date, imei,
               row_number() OVER (PARTITION BY from_phone_number, CAST(start_time AS DATE)
                                  ORDER BY count(*) DESC, imei ASC NULLS LAST) AS r
        FROM clean WHERE from_phone_number IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2, 3),
t AS (SELECT from_phone_number, call_date,
             lag(call_date) OVER (PARTITION BY from_phone_number ORDER BY call_date) AS previous_date,
             lag(imei) OVER (PARTITION BY from_phone_number ORDER BY call_date) AS previous_imei, imei
      FROM d WHERE r = 1)
SELECT * FROM t WHERE previous_date IS NOT NULL AND imei IS DISTINCT FROM previous_imei
"""

UNUSUAL_DAILY_CALLERS_SQL = _WITH_CLEAN + """
, d AS (SELECT from_phone_number, CAST(start_time AS DATE) AS call_date, count(*) AS calls
        FROM clean WHERE from_phone_number IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, avg(calls) OVER (PARTITION BY from_phone_number) AS mean_calls,
             stddev_pop(calls) OVER (PARTITION BY from_phone_number) AS sd_calls,
             count(*) OVER (PARTITION BY from_phone_number) AS days,
             CAST(sum(calls) OVER (PARTITION BY from_phone_number) AS HUGEINT) AS sum_calls,
             CAST(sum(calls * calls) OVER (PARTITION BY from_phone_number) AS HUGEINT) AS sum_squares FROM d)
SELECT from_phone_number, call_date, calls, mean_calls, sd_calls FROM s
WHERE days >= 7
  AND days * calls - sum_calls > 0
  AND (days * calls - sum_calls) * (days * calls - sum_calls) > 9 * (days * sum_squares - sum_calls * sum_calls)
"""

DURATION_PERCENTILES_BY_LOCATION_SQL = _WITH_CLEAN + """
, o AS (SELECT location, call_duration, row_number() OVER (PARTITION BY location ORDER BY call_duration) AS pos,
               count(*) OVER (PARTITION BY location) AS calls
        FROM clean WHERE location IS NOT NULL AND call_duration IS NOT NULL)
SELECT location, max(calls) AS calls,
       min(call_duration) FILTER (WHERE pos >= ceil(0.5 * calls)) AS median_duration,
       min(call_duration) FILTER (WHERE pos >= ceil(0.9 * calls)) AS p90_duration
FROM o GROUP BY 1
"""

RESENT_CALLS_SQL = _WITH_CLEAN + """
SELECT from_phone_number, to_phone_number, start_time, call_duration, imei, location,
       count(DISTINCT source_file) AS files, min(source_file) AS first_file, max(source_file) AS last_file
FROM clean GROUP BY 1, 2, 3, 4, 5, 6 HAVING count(DISTINCT source_file) >= 2
"""

DROP_CALLS_SEEN_IN_EARLIER_FILES_SQL = _WITH_CLEAN + """
SELECT from_phone_number, to_phone_number, start_time, call_duration, imei, location, min(source_file) AS source_file
FROM clean GROUP BY 1, 2, 3, 4, 5, 6
"""

_CLEAN_IMEI = "nullif(regexp_extract(regexp_replace(imei, '[^0-9]', '', 'g'), '^0*([0-9]+)$', 1), '')"
_STRIP = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

IMEI_FORM_VARIANTS_SQL = f"""
SELECT {_CLEAN_IMEI} AS imei, count(DISTINCT imei) AS raw_forms, list(DISTINCT imei ORDER BY imei) AS raw_list,
       count(*) AS rows
FROM call_records WHERE imei IS NOT NULL AND {_CLEAN_IMEI} IS NOT NULL GROUP BY 1 HAVING count(DISTINCT imei) >= 2
"""

LOCATION_SPELLING_VARIANTS_SQL = f"""
SELECT upper({_STRIP.format(c="location")}) AS folded_location, count(DISTINCT location) AS spellings,
       list(DISTINCT location ORDER BY location) AS spelling_list, count(*) AS rows
FROM call_records WHERE location IS NOT NULL GROUP BY 1 HAVING count(DISTINCT location) >= 2
"""

_NORMAL = (
    f"CASE WHEN starts_with({_STRIP.format(c='from_phone_number')}, '+84') "
    f"THEN '0' || substr({_STRIP.format(c='from_phone_number')}, 4) ELSE {_STRIP.format(c='from_phone_number')} END"
)
CALLER_NUMBER_VARIANTS_SQL = f"""
SELECT {_NORMAL} AS normal_number, count(DISTINCT from_phone_number) AS forms,
       list(DISTINCT from_phone_number ORDER BY from_phone_number) AS form_list, count(*) AS rows
FROM call_records WHERE from_phone_number IS NOT NULL GROUP BY 1 HAVING count(DISTINCT from_phone_number) >= 2
"""

CALLERS_WITHOUT_SUBSCRIPTION_SQL = _WITH_CLEAN + """
SELECT from_phone_number, count(*) AS calls FROM clean
WHERE from_phone_number IS NOT NULL AND from_phone_number NOT IN (SELECT phone_number FROM subscriptions)
GROUP BY 1
"""

SILENT_ACTIVE_NUMBERS_SQL = (
    _WITH_CLEAN + ", " + _FLAGS.format(src="subscriptions") + "," + _COVERING + """
SELECT phone_number, real_activation_date FROM covering JOIN rad USING (phone_number)
WHERE phone_number NOT IN (SELECT from_phone_number FROM clean WHERE from_phone_number IS NOT NULL)
"""
)

SUBSCRIBER_PROFILE_SQL = (
    _WITH_CLEAN + ", " + _FLAGS.format(src="subscriptions") + ", rad AS (" + _ACTIVATION + "), prof AS (WITH "
    + _profile("", "clean") + """)
SELECT prof.*, rad.real_activation_date,
       CAST(DATE '2024-03-31' - rad.real_activation_date AS INTEGER) AS tenure_days
FROM prof LEFT JOIN rad ON rad.phone_number = prof.from_phone_number
"""
)

CALLS_OUTSIDE_SUBSCRIPTION_SQL = _WITH_CLEAN + """
SELECT c.* FROM clean c
WHERE c.from_phone_number IS NOT NULL AND c.start_time IS NOT NULL
  AND c.from_phone_number IN (SELECT phone_number FROM subscriptions)
  AND NOT EXISTS (SELECT 1 FROM subscriptions s
                  WHERE s.phone_number = c.from_phone_number
                    AND s.activation_date <= CAST(c.start_time AS DATE)
                    AND (s.deactivation_date IS NULL OR CAST(c.start_time AS DATE) < s.deactivation_date))
"""

# Calls by ownership run: every call joined with every period of its number, the latest run winning.
OWNERSHIP_RUNS_BY_CALL_ACTIVITY_SQL = (
    "WITH subs AS (SELECT * FROM subscriptions UNION ALL SELECT * FROM subscription_changes),"
    + _FLAGS.format(src="subs")
    + """,
numbered AS (
  SELECT *, CAST(sum(CASE WHEN is_start THEN 1 ELSE 0 END)
            OVER (PARTITION BY phone_number ORDER BY pos ROWS UNBOUNDED PRECEDING) AS INTEGER) AS run_number
  FROM flags),
runs AS (
  SELECT phone_number, run_number, max(activation_date) FILTER (WHERE is_start) AS run_start,
         (list(deactivation_date ORDER BY pos DESC))[1] AS run_end
  FROM numbered GROUP BY 1, 2),
clean AS ("""
    + CLEAN_CALLS_SQL
    + "UNION ALL "
    + CLEAN_CALLS_SQL.replace("FROM call_records", "FROM call_records_april")
    + """),
calls AS (SELECT row_number() OVER () AS id, * FROM clean),
owned AS (
  SELECT c.id, max(n.run_number) AS run_number
  FROM calls c JOIN numbered n ON c.from_phone_number = n.phone_number
  WHERE n.activation_date <= CAST(c.start_time AS DATE)
    AND (n.deactivation_date IS NULL OR n.deactivation_date > CAST(c.start_time AS DATE))
  GROUP BY 1)
SELECT r.phone_number, r.run_number, r.run_start, r.run_end,
       r.run_number = max(r.run_number) OVER (PARTITION BY r.phone_number) AS is_latest,
       coalesce(u.number_of_call, 0) AS number_of_call, u.total_call_duration,
       coalesce(u.call_in_working_hour, 0) AS call_in_working_hour
FROM runs r LEFT JOIN (
  SELECT c.from_phone_number AS phone_number, o.run_number, count(*) AS number_of_call,
         CAST(sum(c.call_duration) AS BIGINT) AS total_call_duration,
         count(*) FILTER (WHERE hour(c.start_time) BETWEEN 8 AND 17) AS call_in_working_hour
  FROM calls c JOIN owned o USING (id) GROUP BY 1, 2) u USING (phone_number, run_number)
"""
)

_TS = "CASE WHEN regexp_full_match(start_time, '\\d{1,2}/\\d{1,2}/\\d{4} \\d{1,2}:\\d{1,2}:\\d{1,2}') THEN try_strptime(start_time, '%d/%m/%Y %H:%M:%S') END"
_DUR = "try_cast(nullif(regexp_replace(call_duration, '[^0-9]', '', 'g'), '') AS BIGINT)"

QUARANTINE_CALL_RECORDS_SQL = f"""
WITH r AS (
  SELECT *, CASE WHEN from_phone_number IS NULL THEN 'null_caller'
                 WHEN ({_TS}) IS NULL THEN 'bad_start_time'
                 WHEN ({_DUR}) IS NULL THEN 'bad_duration' END AS reason
  FROM call_records)
SELECT * FROM r WHERE reason IS NOT NULL
"""

CALL_FILE_QUALITY_REPORT_SQL = f"""
WITH raw AS (
  SELECT source_file, count(*) AS raw_rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM call_records x WHERE x.source_file = r.source_file)) AS repeat_rows,
         count(*) FILTER (WHERE from_phone_number IS NULL) AS null_caller,
         count(*) FILTER (WHERE ({_TS}) IS NULL) AS bad_start_time,
         count(*) FILTER (WHERE ({_DUR}) IS NULL) AS bad_duration,
         count(*) FILTER (WHERE ({_CLEAN_IMEI}) IS NULL) AS bad_imei,
         count(*) FILTER (WHERE location IS NULL) AS null_location
  FROM call_records r GROUP BY 1),
clean AS ({CLEAN_CALLS_SQL}),
c AS (SELECT source_file, count(*) AS clean_rows,
             count(*) FILTER (WHERE CAST(start_time AS DATE) < {_BATCH}) AS late_rows
      FROM clean GROUP BY 1)
SELECT raw.source_file, {_BATCH.replace('source_file', 'raw.source_file')} AS batch_date, raw_rows, repeat_rows,
       coalesce(clean_rows, 0) AS clean_rows, null_caller, bad_start_time, bad_duration, bad_imei, null_location,
       coalesce(late_rows, 0) AS late_rows
FROM raw LEFT JOIN c USING (source_file)
"""


# Cleaned calls with the batch day of their file in front.
STREAMED_DAILY_ZONE_SQL = f"SELECT {_BATCH} AS batch_date, * FROM ({CLEAN_CALLS_SQL})"

# Calls and total duration per hour-aligned window of start time and cell.
HOURLY_LOCATION_TRAFFIC_SQL = _WITH_CLEAN + """
SELECT date_trunc('hour', start_time) AS window_start, date_trunc('hour', start_time) + INTERVAL 1 HOUR AS window_end,
       location, count(*) AS calls, CAST(sum(call_duration) AS BIGINT) AS total_duration
FROM clean WHERE start_time IS NOT NULL GROUP BY 1, 2, 3
"""


# A processed zone written day by day holds exactly the cleaned calls: no differences.
RECONCILE_PROCESSED_ZONE_SQL = f"""
SELECT 'actual_only' AS side, *, CAST(0 AS BIGINT) AS copies FROM ({CLEAN_CALLS_SQL}) WHERE false
"""


# Cleaned calls of both months; only the later files have a call_type.
_BOTH_MONTHS = (
    "WITH clean AS ("
    + CLEAN_CALLS_SQL.replace("location, source_file", "location, source_file, NULL AS call_type")
    + "UNION ALL "
    + CLEAN_CALLS_SQL.replace("location, source_file", "location, source_file, call_type").replace("FROM call_records", "FROM call_records_april")
    + ")"
)

# Caller profiles over the calls of both months.
CALLER_PROFILE_OF_BOTH_MONTHS_SQL = _BOTH_MONTHS + "," + _profile("", "clean")

# Row counts of every day as they are if both zones hold all of it.
DAILY_ZONE_AUDIT_SQL = (
    _BOTH_MONTHS
    + f""",
raw AS (SELECT source_file FROM call_records UNION ALL SELECT source_file FROM call_records_april),
raw_days AS (SELECT {_BATCH} AS batch_date, count(*) AS raw_rows FROM raw GROUP BY 1),
clean_days AS (
  SELECT {_BATCH} AS batch_date, count(*) AS clean_rows, count(DISTINCT from_phone_number) AS profiles,
         count(from_phone_number) AS profiled_calls
  FROM clean GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY)) AS DATE) AS batch_date FROM raw_days)
SELECT batch_date, coalesce(raw_rows, 0) AS raw_rows, coalesce(clean_rows, 0) AS clean_rows, coalesce(clean_rows, 0) AS processed_rows,
       coalesce(profiles, 0) AS profiles, coalesce(profiled_calls, 0) AS profiled_calls, coalesce(raw_rows, 0) > 0 AS complete
FROM days LEFT JOIN raw_days USING (batch_date) LEFT JOIN clean_days USING (batch_date)
"""
)

_CALLER_AND_CALLEE = f"{_NORMAL} AS caller, {_NORMAL.replace('from_phone_number', 'to_phone_number')} AS callee"

# Cleaned calls with every column in its normal form, equal rows kept once.
CLEAN_CALLS_BY_METADATA_SQL = (
    _BOTH_MONTHS
    + f""", calls AS (SELECT *, {_CALLER_AND_CALLEE} FROM clean)
SELECT DISTINCT caller AS from_phone_number, callee AS to_phone_number, start_time, call_duration, imei,
       upper({_STRIP.format(c="location")}) AS location, source_file, upper({_STRIP.format(c="call_type")}) AS call_type
FROM calls
"""
)

# Moves between cells: each caller's calls in order, compared with the one before.
CELL_TO_CELL_MOVES_SQL = (
    _BOTH_MONTHS
    + f""",
seen AS (
  SELECT DISTINCT {_NORMAL} AS caller, start_time, upper({_STRIP.format(c="location")}) AS cell
  FROM clean WHERE from_phone_number IS NOT NULL AND start_time IS NOT NULL AND location IS NOT NULL),
steps AS (SELECT caller, lag(cell) OVER (PARTITION BY caller ORDER BY start_time, cell) AS before, cell FROM seen)
SELECT before AS from_location, cell AS to_location, count(*) AS moves, count(DISTINCT caller) AS callers
FROM steps WHERE before <> cell GROUP BY 1, 2
"""
)

# Contacts of a number that are contacts of each other: every pair of them looked up among the links.
CONTACT_CIRCLE_CLOSENESS_SQL = (
    _BOTH_MONTHS
    + f""",
calls AS (SELECT {_CALLER_AND_CALLEE} FROM clean),
links AS (SELECT caller AS a, callee AS b FROM calls WHERE caller <> callee UNION SELECT callee, caller FROM calls WHERE caller <> callee),
pairs AS (
  SELECT x.a AS number, count(*) AS linked_pairs
  FROM links x JOIN links y ON x.a = y.a AND x.b < y.b JOIN links z ON z.a = x.b AND z.b = y.b GROUP BY 1)
SELECT a AS phone_number, count(*) AS contacts, coalesce(any_value(linked_pairs), 0) AS linked_pairs,
       coalesce(any_value(linked_pairs), 0) / (count(*) * (count(*) - 1) / 2) AS closeness
FROM links LEFT JOIN pairs ON a = number GROUP BY 1 HAVING count(*) >= 2
"""
)

# Daily profiles without the calls that a caller made before its number's real activation date.
REMOVE_FORMER_OWNER_CALLS_SQL = (
    _BOTH_MONTHS
    + ", subs AS (SELECT * FROM subscriptions UNION ALL SELECT * FROM subscription_changes),"
    + _FLAGS.format(src="subs")
    + f""", rad AS ({_ACTIVATION}),
own AS (
  SELECT c.*, {_BATCH} AS batch_date
  FROM clean c LEFT JOIN rad ON rad.phone_number = {_NORMAL}
  WHERE coalesce(real_activation_date <= CAST(start_time AS DATE), true) AND {_BATCH} IS NOT NULL),"""
    + _profile("batch_date", "own")
)


def oracle_queries() -> dict[str, str]:
    """SQL per report name, for reports whose result is fixed exactly."""
    return {
        "real_activation_date": REAL_ACTIVATION_DATE_SQL,
        "real_activation_date_with_ties": REAL_ACTIVATION_DATE_WITH_TIES_SQL,
        "real_activation_date_distinct_input": REAL_ACTIVATION_DATE_DISTINCT_INPUT_SQL,
        "ownership_start_flags": OWNERSHIP_START_FLAGS_SQL,
        "ownership_start_ranks": OWNERSHIP_START_RANKS_SQL,
        "ownership_runs": OWNERSHIP_RUNS_SQL,
        "ownership_runs_by_call_activity": OWNERSHIP_RUNS_BY_CALL_ACTIVITY_SQL,
        "ownership_starts_by_month": OWNERSHIP_STARTS_BY_MONTH_SQL,
        "history_anomalies": HISTORY_ANOMALIES_SQL,
        "recycling_gaps": RECYCLING_GAPS_SQL,
        "active_base_by_month": ACTIVE_BASE_BY_MONTH_SQL,
        "active_numbers_on_date": ACTIVE_NUMBERS_ON_DATE_SQL,
        "reconcile_activation_dedup": RECONCILE_ACTIVATION_DEDUP_SQL,
        "call_file_quality_report": CALL_FILE_QUALITY_REPORT_SQL,
        "caller_profile": CALLER_PROFILE_SQL,
        "caller_profile_by_week": CALLER_PROFILE_BY_WEEK_SQL,
        "caller_call_metrics": CALLER_CALL_METRICS_SQL,
        "handset_usage": HANDSET_USAGE_SQL,
        "location_usage": LOCATION_USAGE_SQL,
        "most_used_handset": MOST_USED_HANDSET_SQL,
        "top_k_locations": TOP_K_LOCATIONS_SQL,
        "daily_active_callers": DAILY_ACTIVE_CALLERS_SQL,
        "daily_location_traffic": DAILY_LOCATION_TRAFFIC_SQL,
        "hourly_call_histogram": HOURLY_CALL_HISTOGRAM_SQL,
        "late_arrivals_by_file": LATE_ARRIVALS_BY_FILE_SQL,
        "top_callers": TOP_CALLERS_SQL,
        "top_called_numbers": TOP_CALLED_NUMBERS_SQL,
        "shared_handsets": SHARED_HANDSETS_SQL,
        "calls_by_handset_type": CALLS_BY_HANDSET_TYPE_SQL,
        "handset_switch_events": HANDSET_SWITCH_EVENTS_SQL,
        "unusual_daily_callers": UNUSUAL_DAILY_CALLERS_SQL,
        "duration_percentiles_by_location": DURATION_PERCENTILES_BY_LOCATION_SQL,
        "resent_calls": RESENT_CALLS_SQL,
        "drop_calls_seen_in_earlier_files": DROP_CALLS_SEEN_IN_EARLIER_FILES_SQL,
        "imei_form_variants": IMEI_FORM_VARIANTS_SQL,
        "location_spelling_variants": LOCATION_SPELLING_VARIANTS_SQL,
        "caller_number_variants": CALLER_NUMBER_VARIANTS_SQL,
        "callers_without_subscription": CALLERS_WITHOUT_SUBSCRIPTION_SQL,
        "silent_active_numbers": SILENT_ACTIVE_NUMBERS_SQL,
        "subscriber_profile": SUBSCRIBER_PROFILE_SQL,
        "calls_outside_subscription": CALLS_OUTSIDE_SUBSCRIPTION_SQL,
        "cell_to_cell_moves": CELL_TO_CELL_MOVES_SQL,
        "contact_circle_closeness": CONTACT_CIRCLE_CLOSENESS_SQL,
        "streaming_real_activation_date": REAL_ACTIVATION_DATE_SQL,
    }
