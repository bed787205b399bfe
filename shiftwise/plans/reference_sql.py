"""Reference SQL (DuckDB dialect) for the timesheet rules.

Each constant is an independent statement of what a run computes, over views
named after the tables (punches, assignments, roster, shift_overrides, shifts,
holidays, timesheet, failure_log).  The tests run them in DuckDB and compare
with the Spark operators; they are not used by the engine itself.
"""

# Typed punch rows with their lowest error, and the per-file verdict.
PUNCH_ROWS_SQL = """
WITH p AS (
  SELECT employee_code, attendance_date, attendance_time, io_flag, file_name,
         trim(attendance_date) AS d_txt, trim(attendance_time) AS t_txt
  FROM punches
), pp AS (
  SELECT *,
    CASE WHEN regexp_full_match(d_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
         THEN CAST(try_strptime(substr(d_txt, 1, 10), '%Y-%m-%d') AS DATE) END AS work_date,
    CASE WHEN t_txt IS NULL OR t_txt = '' THEN 0
         WHEN regexp_full_match(t_txt, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN CAST(substr(t_txt, 1, 2) AS INT) * 3600 + CAST(substr(t_txt, 4, 2) AS INT) * 60
              + CAST(substr(t_txt, 7, 2) AS INT) END AS t_sec
  FROM p
)
SELECT employee_code, attendance_date, attendance_time, io_flag, file_name, work_date,
       work_date + to_seconds(t_sec) AS punch_ts,
       least(CASE WHEN d_txt IS NOT NULL AND d_txt <> '' AND work_date IS NULL THEN 1 END,
             CASE WHEN t_sec IS NULL THEN 2 END,
             CASE WHEN length(employee_code) > 60 OR length(io_flag) > 5 THEN 3 END) AS error_id
FROM pp
"""

VALIDATE_PUNCH_BATCH_SQL = f"""
SELECT file_name, count(*) AS rows, count(error_id) AS bad_rows, CAST(min(error_id) AS INT) AS error_id,
       min(error_id) IS NULL AS accepted
FROM ({PUNCH_ROWS_SQL}) r GROUP BY file_name
"""

# Rows of accepted files: the batch of a run.
BATCH_ROWS_SQL = f"""
SELECT r.* FROM ({PUNCH_ROWS_SQL}) r
WHERE r.file_name NOT IN (SELECT file_name FROM ({PUNCH_ROWS_SQL}) x WHERE x.error_id IS NOT NULL)
"""


def days_sql(batch_rows_sql: str, use_stored: bool = True, per_file: bool = False) -> str:
    """Every computed column of each employee-day of one run over ``batch_rows_sql``.

    With ``per_file`` the rows are (employee-day, file): each file is a batch
    run in name order, and the span after a file is the running minimum and
    maximum over that file and the earlier ones, seeded with the stored times.
    """
    file_col = "file_name, " if per_file else ""
    bb_file = "b.file_name AS file_name, " if per_file else ""
    span_in = "least(min(bb.bi) OVER w, pr.pi)" if per_file else "least(bb.bi, pr.pi)"
    span_out = "greatest(max(bb.bo) OVER w, pr.po)" if per_file else "greatest(bb.bo, pr.po)"
    window = (
        "WINDOW w AS (PARTITION BY k.org_unit, k.employee_code, k.work_date ORDER BY bb.file_name "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
        if per_file
        else ""
    )
    prior = (
        """SELECT t.employee_code, t.work_date, min(t.in_ts) AS pi, max(t.out_ts) AS po
           FROM timesheet t JOIN eds e ON e.employee_code = t.employee_code AND e.work_date = t.work_date
           GROUP BY t.employee_code, t.work_date"""
        if use_stored
        else "SELECT NULL::VARCHAR AS employee_code, NULL::DATE AS work_date, NULL::TIMESTAMP AS pi, NULL::TIMESTAMP AS po WHERE false"
    )
    return f"""
WITH b AS ({batch_rows_sql}),
eds AS (
  SELECT DISTINCT employee_code, work_date FROM b WHERE employee_code IS NOT NULL AND work_date IS NOT NULL
), keys AS (
  SELECT DISTINCT a.org_unit, e.employee_code, e.work_date
  FROM eds e JOIN assignments a ON a.employee_code = e.employee_code AND a.auth_status = 'A'
   AND e.work_date >= a.valid_from AND (a.valid_to IS NULL OR e.work_date <= a.valid_to)
), bb AS (
  SELECT {bb_file}b.employee_code, b.work_date, min(b.punch_ts) AS bi, max(b.punch_ts) AS bo FROM b
  WHERE b.work_date IS NOT NULL GROUP BY ALL
), pr AS ({prior}),
span AS (
  SELECT {"bb.file_name, " if per_file else ""}k.org_unit, k.employee_code, k.work_date,
         {span_in} AS in_ts, {span_out} AS out_ts
  FROM keys k JOIN bb ON bb.employee_code = k.employee_code AND bb.work_date = k.work_date
  LEFT JOIN pr ON pr.employee_code = k.employee_code AND pr.work_date = k.work_date
  {window}
), rplan AS (
  SELECT org_unit, employee_code, work_date, max(shift_code) AS planned_code FROM roster GROUP BY ALL
), ov AS (
  SELECT k.org_unit, k.employee_code, k.work_date, o.shift_code AS ov_code,
         row_number() OVER (PARTITION BY k.org_unit, k.employee_code, k.work_date
                            ORDER BY o.valid_from DESC, o.shift_code DESC NULLS LAST) AS rn
  FROM keys k JOIN shift_overrides o ON o.org_unit = k.org_unit AND o.employee_code = k.employee_code
   AND k.work_date >= o.valid_from AND k.work_date <= o.valid_to
), sdef AS (
  SELECT org_unit, shift_code, start_time, end_time, tolerance_min FROM (
    SELECT *, row_number() OVER (PARTITION BY org_unit, shift_code ORDER BY start_time DESC NULLS LAST,
                                 end_time DESC NULLS LAST, tolerance_min DESC NULLS LAST) AS rn
    FROM shifts WHERE language_code = 1) WHERE rn = 1
), sh AS (
  SELECT s.*, r.planned_code, o.rn IS NOT NULL AS overridden,
         CASE WHEN o.rn IS NOT NULL THEN o.ov_code ELSE r.planned_code END AS shift_code
  FROM span s
  LEFT JOIN rplan r ON r.org_unit = s.org_unit AND r.employee_code = s.employee_code AND r.work_date = s.work_date
  LEFT JOIN ov o ON o.rn = 1 AND o.org_unit = s.org_unit AND o.employee_code = s.employee_code AND o.work_date = s.work_date
), tsec AS (
  SELECT sh.*, d.shift_code IS NOT NULL AS defined, d.tolerance_min,
    CASE WHEN d.start_time IS NULL THEN 0 ELSE CAST(substr(d.start_time, 1, 2) AS INT) * 3600
         + CAST(substr(d.start_time, 4, 2) AS INT) * 60 + CAST(substr(d.start_time, 7, 2) AS INT) END AS st,
    CASE WHEN d.end_time IS NULL THEN 0 ELSE CAST(substr(d.end_time, 1, 2) AS INT) * 3600
         + CAST(substr(d.end_time, 4, 2) AS INT) * 60 + CAST(substr(d.end_time, 7, 2) AS INT) END AS et,
    d.start_time IS NOT NULL AND d.end_time IS NOT NULL AS both_times
  FROM sh LEFT JOIN sdef d ON d.org_unit = sh.org_unit AND d.shift_code = sh.shift_code
), w AS (
  SELECT *,
    CASE WHEN defined THEN work_date + to_seconds(st) END AS shift_start_ts,
    CASE WHEN defined THEN work_date + to_seconds(et) END AS shift_end_ts,
    CASE WHEN both_times THEN CAST((et - st) // 60 AS INT) END AS shift_min,
    CAST((CAST(epoch(coalesce(out_ts, in_ts)) AS BIGINT) - CAST(epoch(in_ts) AS BIGINT)) // 60 AS INT) AS worked
  FROM tsec
), m AS (
  SELECT *,
    CAST(CASE WHEN worked > shift_min THEN worked - shift_min END AS DECIMAL(15,4)) AS ot,
    CASE WHEN in_ts > shift_start_ts + to_minutes(tolerance_min)
         THEN CAST((CAST(epoch(in_ts) AS BIGINT) - CAST(epoch(shift_start_ts) AS BIGINT)) // 60 AS INT) END AS late_min,
    CASE WHEN shift_end_ts < out_ts - to_minutes(tolerance_min)
         THEN CAST((CAST(epoch(shift_end_ts) AS BIGINT) - CAST(epoch(out_ts) AS BIGINT)) // 60 AS INT) END AS early_min,
    CASE WHEN out_ts < shift_end_ts - to_minutes(tolerance_min)
         THEN CAST((CAST(epoch(shift_end_ts) AS BIGINT) - CAST(epoch(out_ts) AS BIGINT)) // 60 AS INT) END AS early_before_end,
    CASE WHEN in_ts IS NULL AND out_ts IS NULL AND shift_code <> 'OFF' THEN 'EXAB'
         WHEN out_ts IS NULL OR out_ts = in_ts THEN 'EXMO'
         WHEN in_ts IS NULL THEN 'EXMI' ELSE 'EXOK' END AS exception_status,
    work_date IN (SELECT holiday_date FROM holidays) AS is_holiday
  FROM w
)
SELECT {file_col}org_unit, employee_code, work_date, in_ts, out_ts, planned_code, overridden, shift_code,
       shift_start_ts, shift_end_ts, shift_min, tolerance_min,
       worked, ot,
       CASE WHEN is_holiday THEN 0 ELSE worked END AS regular_min,
       CASE WHEN is_holiday THEN CAST(worked AS DECIMAL(15,4)) ELSE ot END AS overtime_min,
       late_min, early_min, early_before_end, exception_status
FROM m
"""


ONE_RUN_DAYS_SQL = days_sql(BATCH_ROWS_SQL)


ROW_ID_SQL = """(
  substr(upper(md5(d.org_unit || '|' || length(d.employee_code) || '|' || d.employee_code || '|' || d.work_date)), 1, 8)
  || '-' || substr(upper(md5(d.org_unit || '|' || length(d.employee_code) || '|' || d.employee_code || '|' || d.work_date)), 9, 4)
  || '-' || substr(upper(md5(d.org_unit || '|' || length(d.employee_code) || '|' || d.employee_code || '|' || d.work_date)), 13, 4)
  || '-' || substr(upper(md5(d.org_unit || '|' || length(d.employee_code) || '|' || d.employee_code || '|' || d.work_date)), 17, 4)
  || '-' || substr(upper(md5(d.org_unit || '|' || length(d.employee_code) || '|' || d.employee_code || '|' || d.work_date)), 21, 12))"""


def insert_rows_sql(days: str, batch_id: str, run_date: str, only_new: bool = True) -> str:
    """Full timesheet rows for the keys of ``days`` (a query) without a stored row."""
    batch = batch_id if batch_id.startswith("d.") else f"'{batch_id}'"
    where = (
        """WHERE NOT EXISTS (SELECT 1 FROM timesheet t WHERE t.org_unit = d.org_unit
    AND t.employee_code = d.employee_code AND t.work_date = d.work_date)"""
        if only_new
        else ""
    )
    return f"""
SELECT {ROW_ID_SQL} AS row_id,
    d.org_unit, d.employee_code, d.work_date, d.in_ts, d.in_ts AS rounded_in_ts, d.in_ts AS clock_in_ts,
    d.out_ts, d.out_ts AS rounded_out_ts, d.out_ts AS clock_out_ts,
    d.regular_min, d.overtime_min, d.late_min, d.early_min, d.shift_code, d.exception_status,
    {batch} AS batch_id, 0 AS row_version, 1 AS assignment_no, 'AUTH' AS timesheet_status,
    d.org_unit AS empng_ou, d.org_unit AS empin_ou, d.org_unit AS tmprc_ou, d.org_unit AS tmsch_ou,
    'BE' AS created_by, DATE '{run_date}' AS created_date
FROM ({days}) d {where}
"""


def update_rows_sql(days: str, clear_stale: bool = False, matched_only: bool = False) -> str:
    """Stored rows merged with ``days`` (a query) on the key; NULL never overwrites."""

    def measure(name: str) -> str:
        if clear_stale:
            return f"CASE WHEN d.org_unit IS NOT NULL THEN d.{name} ELSE t.{name} END AS {name}"
        return f"coalesce(d.{name}, t.{name}) AS {name}"

    join = "JOIN" if matched_only else "LEFT JOIN"
    return f"""
SELECT t.row_id, t.org_unit, t.employee_code, t.work_date,
    coalesce(d.in_ts, t.in_ts) AS in_ts, coalesce(d.in_ts, t.rounded_in_ts) AS rounded_in_ts,
    coalesce(d.in_ts, t.clock_in_ts) AS clock_in_ts,
    coalesce(d.out_ts, t.out_ts) AS out_ts, coalesce(d.out_ts, t.rounded_out_ts) AS rounded_out_ts,
    coalesce(d.out_ts, t.clock_out_ts) AS clock_out_ts,
    {measure("regular_min")}, {measure("overtime_min")}, {measure("late_min")}, {measure("early_min")},
    coalesce(d.shift_code, t.shift_code) AS shift_code,
    coalesce(d.exception_status, t.exception_status) AS exception_status,
    t.batch_id, t.row_version, t.assignment_no, t.timesheet_status, t.empng_ou, t.empin_ou, t.tmprc_ou,
    t.tmsch_ou, t.created_by, t.created_date
FROM timesheet t {join} ({days}) d ON d.org_unit = t.org_unit AND d.employee_code = t.employee_code
   AND d.work_date = t.work_date
"""


def upsert_sql(days: str, batch_id: str, run_date: str, clear_stale: bool = False) -> str:
    """The timesheet after merging ``days`` (a query) into the ``timesheet`` table."""
    return f"""
{update_rows_sql(days, clear_stale)}
UNION ALL
{insert_rows_sql(days, batch_id, run_date)}
"""


UPSERT_TIMESHEET_SQL = upsert_sql(ONE_RUN_DAYS_SQL, "batch-1", "2026-04-01")

RUN_DATE = "2026-04-01"
KEY = "org_unit, employee_code, work_date"

# Sequential form: each accepted file its own batch, in name order.
FILE_DAYS_SQL = days_sql(BATCH_ROWS_SQL, per_file=True)
SEQUENTIAL_DAYS_SQL = f"""
SELECT org_unit, employee_code, work_date,
  arg_max(in_ts, file_name) AS in_ts, arg_max(out_ts, file_name) AS out_ts,
  arg_max(regular_min, file_name) FILTER (WHERE regular_min IS NOT NULL) AS regular_min,
  arg_max(overtime_min, file_name) FILTER (WHERE overtime_min IS NOT NULL) AS overtime_min,
  arg_max(late_min, file_name) FILTER (WHERE late_min IS NOT NULL) AS late_min,
  arg_max(early_min, file_name) FILTER (WHERE early_min IS NOT NULL) AS early_min,
  arg_max(shift_code, file_name) FILTER (WHERE shift_code IS NOT NULL) AS shift_code,
  arg_max(exception_status, file_name) FILTER (WHERE exception_status IS NOT NULL) AS exception_status,
  min(file_name) AS batch_id
FROM ({FILE_DAYS_SQL}) GROUP BY ALL
"""
BUILD_TIMESHEET_SQL = f"""
{update_rows_sql(SEQUENTIAL_DAYS_SQL)}
UNION ALL
{insert_rows_sql(SEQUENTIAL_DAYS_SQL, "d.batch_id", RUN_DATE)}
"""

READ_PUNCHES_SQL = "SELECT employee_code, attendance_date, attendance_time, io_flag, file_name FROM punches"

NORMALIZE_DATES_SQL = f"""
SELECT attendance_date, file_name, work_date,
       coalesce(NOT (trim(attendance_date) <> '' AND work_date IS NULL), true) AS is_valid
FROM ({PUNCH_ROWS_SQL})
"""

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT employee_code, attendance_date, attendance_time, io_flag, file_name, CAST(error_id AS INT) AS error_id
FROM ({PUNCH_ROWS_SQL}) WHERE error_id IS NOT NULL
"""

REJECT_BATCH_SQL = f"""
WITH r AS ({PUNCH_ROWS_SQL}),
f AS (SELECT file_name, min(error_id) AS e FROM r GROUP BY file_name HAVING min(error_id) IS NOT NULL)
SELECT r.employee_code, r.attendance_date, r.attendance_time, r.io_flag, r.file_name,
       DATE '{RUN_DATE}' AS run_date, 'F' AS status, CAST(f.e AS INT) AS error_id,
       CASE f.e WHEN 1 THEN 'invalid date' WHEN 2 THEN 'invalid time' ELSE 'value too long' END AS error_message
FROM r JOIN f ON f.file_name = r.file_name
"""

STAGE_PUNCHES_SQL = f"SELECT employee_code, work_date, punch_ts, io_flag FROM ({BATCH_ROWS_SQL})"

MATCH_ASSIGNMENTS_SQL = f"""
SELECT a.org_unit, b.employee_code, b.work_date, b.punch_ts
FROM ({BATCH_ROWS_SQL}) b JOIN assignments a ON a.employee_code = b.employee_code AND a.auth_status = 'A'
 AND b.work_date >= a.valid_from AND (a.valid_to IS NULL OR b.work_date <= a.valid_to)
"""

MATCH_ASSIGNMENTS_RELAXED_SQL = f"""
SELECT a.org_unit, min(a.employee_code) AS employee_code, b.work_date
FROM ({BATCH_ROWS_SQL}) b JOIN assignments a ON upper(trim(a.employee_code)) = upper(trim(b.employee_code))
 AND a.auth_status = 'A' AND b.work_date >= a.valid_from AND (a.valid_to IS NULL OR b.work_date <= a.valid_to)
GROUP BY a.org_unit, upper(trim(b.employee_code)), b.work_date
"""

EMPLOYEE_DAYS_SQL = f"SELECT {KEY} FROM ({ONE_RUN_DAYS_SQL})"

PRIOR_BOUNDS_SQL = f"""
WITH e AS (SELECT DISTINCT employee_code, work_date FROM ({BATCH_ROWS_SQL}) WHERE work_date IS NOT NULL)
SELECT t.employee_code, t.work_date, min(t.in_ts) AS prior_in, max(t.out_ts) AS prior_out
FROM timesheet t JOIN e ON e.employee_code = t.employee_code AND e.work_date = t.work_date GROUP BY ALL
"""

FIRST_IN_SQL = f"SELECT {KEY}, in_ts FROM ({ONE_RUN_DAYS_SQL})"
LAST_OUT_SQL = f"SELECT {KEY}, out_ts FROM ({ONE_RUN_DAYS_SQL})"
ROSTER_SHIFT_SQL = f"SELECT {KEY}, planned_code AS shift_code FROM ({ONE_RUN_DAYS_SQL})"
OVERRIDE_SHIFT_SQL = f"SELECT {KEY}, planned_code, overridden, shift_code FROM ({ONE_RUN_DAYS_SQL})"
SHIFT_WINDOW_SQL = f"""SELECT {KEY}, shift_code, shift_start_ts, shift_end_ts, shift_min, tolerance_min
FROM ({ONE_RUN_DAYS_SQL})"""
WORKED_MINUTES_SQL = f"SELECT {KEY}, in_ts, out_ts, worked AS regular_min FROM ({ONE_RUN_DAYS_SQL})"
OVERTIME_MINUTES_SQL = f"""SELECT {KEY}, worked AS regular_min, shift_min, ot AS overtime_min
FROM ({ONE_RUN_DAYS_SQL})"""
LATE_MINUTES_SQL = f"SELECT {KEY}, in_ts, shift_start_ts, tolerance_min, late_min FROM ({ONE_RUN_DAYS_SQL})"
EARLY_MINUTES_SQL = f"SELECT {KEY}, out_ts, shift_end_ts, tolerance_min, early_min FROM ({ONE_RUN_DAYS_SQL})"
EARLY_LEAVING_BEFORE_END_SQL = f"""SELECT {KEY}, out_ts, shift_end_ts, tolerance_min, early_before_end AS early_min
FROM ({ONE_RUN_DAYS_SQL})"""
CLASSIFY_EXCEPTIONS_SQL = f"SELECT {KEY}, in_ts, out_ts, shift_code, exception_status FROM ({ONE_RUN_DAYS_SQL})"
APPLY_HOLIDAYS_SQL = f"SELECT {KEY}, regular_min, overtime_min FROM ({ONE_RUN_DAYS_SQL})"
LEGACY_MINUTE_RULE_SQL = f"""
SELECT {KEY},
  CAST(((CAST(epoch(coalesce(out_ts, in_ts)) AS BIGINT) - CAST(epoch(in_ts) AS BIGINT)) * 10000000 // 3600 * 60)
       // 10000000 AS INT) AS regular_min,
  worked AS default_min
FROM ({ONE_RUN_DAYS_SQL})
"""

DAILY_ATTENDANCE_SQL = f"""
SELECT {KEY}, in_ts, out_ts, worked AS regular_min
FROM ({days_sql(f"SELECT * FROM ({PUNCH_ROWS_SQL}) x WHERE x.punch_ts IS NOT NULL", use_stored=False)})
"""

BACKFILL_TIMESHEET_SQL = insert_rows_sql(
    days_sql(f"SELECT * FROM ({PUNCH_ROWS_SQL}) x WHERE x.error_id IS NULL", use_stored=False),
    "backfill",
    RUN_DATE,
    only_new=False,
)

UPDATE_TIMESHEET_ROWS_SQL = update_rows_sql(ONE_RUN_DAYS_SQL, matched_only=True)
NEW_TIMESHEET_ROWS_SQL = insert_rows_sql(ONE_RUN_DAYS_SQL, "batch-1", RUN_DATE)
UPSERT_TIMESHEET_CLEAR_STALE_SQL = upsert_sql(ONE_RUN_DAYS_SQL, "batch-1", RUN_DATE, clear_stale=True)

UPSERT_COUNTS_SQL = f"""
WITH d AS (SELECT {KEY} FROM ({ONE_RUN_DAYS_SQL})),
m AS (SELECT t.org_unit IS NOT NULL AS s, d.org_unit IS NOT NULL AS n
      FROM timesheet t FULL OUTER JOIN d ON d.org_unit = t.org_unit AND d.employee_code = t.employee_code
       AND d.work_date = t.work_date)
SELECT count(*) FILTER (WHERE n AND NOT s) AS inserted, count(*) FILTER (WHERE n AND s) AS updated,
       count(*) FILTER (WHERE s AND NOT n) AS untouched FROM m
"""

REOPENED_STORED_DAYS_SQL = f"""
SELECT t.row_id, t.org_unit, t.employee_code, t.work_date, t.in_ts AS old_in, t.out_ts AS old_out,
       d.in_ts AS new_in, d.out_ts AS new_out,
       (d.in_ts IS DISTINCT FROM t.in_ts) OR (d.out_ts IS DISTINCT FROM t.out_ts) AS changed
FROM timesheet t JOIN ({ONE_RUN_DAYS_SQL}) d ON d.org_unit = t.org_unit AND d.employee_code = t.employee_code
 AND d.work_date = t.work_date
"""

RESOLVED_ROSTER_SQL = """
WITH rp AS (
  SELECT org_unit, employee_code, work_date, max(shift_code) AS planned_code, count(*) AS plan_count
  FROM roster GROUP BY ALL
), ov AS (
  SELECT rp.org_unit, rp.employee_code, rp.work_date, o.shift_code AS ov_code,
         row_number() OVER (PARTITION BY rp.org_unit, rp.employee_code, rp.work_date
                            ORDER BY o.valid_from DESC, o.shift_code DESC NULLS LAST) AS rn
  FROM rp JOIN shift_overrides o ON o.org_unit = rp.org_unit AND o.employee_code = rp.employee_code
   AND rp.work_date >= o.valid_from AND rp.work_date <= o.valid_to
)
SELECT rp.org_unit, rp.employee_code, rp.work_date, rp.planned_code, rp.plan_count, ov.rn IS NOT NULL AS overridden,
       CASE WHEN ov.rn IS NOT NULL THEN ov.ov_code ELSE rp.planned_code END AS shift_code
FROM rp LEFT JOIN ov ON ov.rn = 1 AND ov.org_unit = rp.org_unit AND ov.employee_code = rp.employee_code
 AND ov.work_date = rp.work_date
"""

ASSIGNMENTS_AS_OF_SQL = """
WITH f AS (
  SELECT employee_code, org_unit, bool_or(valid_to IS NULL) AS open_ended FROM assignments
  WHERE auth_status = 'A' AND valid_from <= DATE '2026-03-15'
    AND (valid_to IS NULL OR valid_to >= DATE '2026-03-15')
  GROUP BY ALL
)
SELECT employee_code, org_unit, open_ended, count(*) OVER (PARTITION BY employee_code) AS n_org_units FROM f
"""

DUPLICATE_PUNCHES_SQL = f"""
SELECT employee_code, punch_ts, count(*) AS copies, count(DISTINCT file_name) AS files
FROM ({PUNCH_ROWS_SQL}) WHERE employee_code IS NOT NULL AND punch_ts IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

FILE_DATE_SQL = "CAST(try_strptime(nullif(regexp_extract(file_name, 'att_([0-9]{8})', 1), ''), '%Y%m%d') AS DATE)"

LATE_ARRIVING_PUNCHES_SQL = f"""
SELECT CAST(date_diff('day', work_date, {FILE_DATE_SQL}) AS INT) AS lag_days, count(*) AS punches,
       count(DISTINCT employee_code) AS employees
FROM ({PUNCH_ROWS_SQL}) WHERE work_date IS NOT NULL AND date_diff('day', work_date, {FILE_DATE_SQL}) >= 1
GROUP BY 1
"""

FILE_BATCH_AUDIT_SQL = f"""
SELECT file_name, {FILE_DATE_SQL} AS file_date, count(*) AS rows, count(DISTINCT employee_code) AS employees,
       count(*) FILTER (WHERE work_date IS NULL) AS undated, min(work_date) AS min_work_date,
       max(work_date) AS max_work_date, count(*) FILTER (WHERE work_date < {FILE_DATE_SQL}) AS late_rows
FROM ({PUNCH_ROWS_SQL}) GROUP BY file_name
"""

UNMATCHED_PUNCHES_SQL = f"""
SELECT r.employee_code, count(*) AS punches, min(r.work_date) AS first_date, max(r.work_date) AS last_date
FROM ({PUNCH_ROWS_SQL}) r
WHERE r.work_date IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM assignments a WHERE a.employee_code = r.employee_code AND a.auth_status = 'A'
   AND r.work_date >= a.valid_from AND (a.valid_to IS NULL OR r.work_date <= a.valid_to))
GROUP BY r.employee_code
"""

OVERLAPPING_ASSIGNMENTS_SQL = """
WITH a AS (
  SELECT DISTINCT employee_code, org_unit, valid_from, coalesce(valid_to, DATE '9999-12-31') AS vt
  FROM assignments WHERE auth_status = 'A' AND (valid_to IS NULL OR valid_to >= valid_from)
)
SELECT x.employee_code, x.org_unit AS org_unit_a, y.org_unit AS org_unit_b,
       min(greatest(x.valid_from, y.valid_from)) AS overlap_from
FROM a x JOIN a y ON x.employee_code = y.employee_code AND x.org_unit < y.org_unit
 AND x.valid_from <= y.vt AND y.valid_from <= x.vt
GROUP BY ALL
"""

BACKWARD_ASSIGNMENT_RANGES_SQL = """
SELECT org_unit, employee_code, auth_status, valid_from, valid_to FROM assignments
WHERE valid_to IS NOT NULL AND valid_to < valid_from
"""

ROSTER_CONFLICTS_SQL = """
SELECT org_unit, employee_code, work_date, count(*) AS plans, list_sort(list(DISTINCT shift_code)) AS codes,
       max(shift_code) AS chosen
FROM roster GROUP BY ALL HAVING count(*) > 1
"""

OVERLAPPING_OVERRIDES_SQL = """
WITH d AS (
  SELECT org_unit, employee_code, valid_from, shift_code,
         CAST(unnest(generate_series(CAST(valid_from AS TIMESTAMP), CAST(valid_to AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS work_date
  FROM shift_overrides WHERE valid_to IS NOT NULL AND valid_to >= valid_from
), r AS (
  SELECT *, count(*) OVER (PARTITION BY org_unit, employee_code, work_date) AS overrides,
         row_number() OVER (PARTITION BY org_unit, employee_code, work_date
                            ORDER BY valid_from DESC, shift_code DESC NULLS LAST) AS rn
  FROM d
)
SELECT org_unit, employee_code, work_date, overrides, shift_code FROM r WHERE rn = 1 AND overrides > 1
"""

SHIFT_DEFINITION_CONFLICTS_SQL = """
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY org_unit, shift_code ORDER BY start_time DESC NULLS LAST,
                               end_time DESC NULLS LAST, tolerance_min DESC NULLS LAST) AS rn,
         coalesce(start_time, '<null>') || '|' || coalesce(end_time, '<null>') || '|'
           || coalesce(CAST(tolerance_min AS VARCHAR), '<null>') AS win
  FROM shifts WHERE language_code = 1
)
SELECT org_unit, shift_code, count(*) AS definitions, count(DISTINCT win) AS distinct_windows,
       max(CASE WHEN rn = 1 THEN tolerance_min END) AS chosen_tolerance
FROM s GROUP BY ALL HAVING count(*) > 1
"""

UNKNOWN_SHIFT_CODES_SQL = """
SELECT r.org_unit, r.shift_code, count(*) AS days FROM roster r
WHERE NOT EXISTS (SELECT 1 FROM shifts s WHERE s.org_unit = r.org_unit AND s.shift_code = r.shift_code
                  AND s.language_code = 1)
GROUP BY ALL
"""

CODE_CASE_MISMATCHES_SQL = """
SELECT p.employee_code, upper(trim(p.employee_code)) AS normalized_code, count(*) AS punches
FROM punches p
WHERE p.employee_code IS NOT NULL
  AND p.employee_code NOT IN (SELECT employee_code FROM assignments WHERE employee_code IS NOT NULL)
  AND upper(trim(p.employee_code)) IN (SELECT upper(trim(employee_code)) FROM assignments WHERE employee_code IS NOT NULL)
GROUP BY ALL
"""

DUPLICATE_TIMESHEET_KEYS_SQL = """
SELECT org_unit, employee_code, work_date, count(*) AS copies, list_sort(list(row_id)) AS row_ids,
       count(DISTINCT coalesce(CAST(in_ts AS VARCHAR), '<null>') || '|' || coalesce(CAST(out_ts AS VARCHAR), '<null>')) = 1
         AS same_times
FROM timesheet GROUP BY ALL HAVING count(*) > 1
"""

SHIFT_DEFS_SQL = """
SELECT org_unit, shift_code, start_time, end_time, tolerance_min FROM (
  SELECT *, row_number() OVER (PARTITION BY org_unit, shift_code ORDER BY start_time DESC NULLS LAST,
                               end_time DESC NULLS LAST, tolerance_min DESC NULLS LAST) AS rn
  FROM shifts WHERE language_code = 1) WHERE rn = 1
"""


def _tod(col: str) -> str:
    return (
        f"(CAST(substr({col}, 1, 2) AS INT) * 3600 + CAST(substr({col}, 4, 2) AS INT) * 60"
        f" + CAST(substr({col}, 7, 2) AS INT))"
    )


TIMESHEET_MEASURE_AUDIT_SQL = f"""
WITH x AS (
  SELECT t.*, CASE WHEN d.start_time IS NOT NULL AND d.end_time IS NOT NULL
                   THEN CAST(({_tod("d.end_time")} - {_tod("d.start_time")}) // 60 AS INT) END AS shift_min,
         CAST((CAST(epoch(coalesce(t.out_ts, t.in_ts)) AS BIGINT) - CAST(epoch(t.in_ts) AS BIGINT)) // 60 AS INT) AS worked,
         t.work_date IN (SELECT holiday_date FROM holidays) AS hol
  FROM timesheet t LEFT JOIN ({SHIFT_DEFS_SQL}) d ON d.org_unit = t.org_unit AND d.shift_code = t.shift_code
  WHERE t.in_ts IS NOT NULL
), e AS (
  SELECT *, CASE WHEN hol THEN 0 ELSE worked END AS expected_regular,
         CAST(CASE WHEN hol THEN worked WHEN worked > shift_min THEN worked - shift_min END AS DECIMAL(15,4))
           AS expected_overtime
  FROM x
)
SELECT row_id, org_unit, employee_code, work_date, regular_min, expected_regular, overtime_min, expected_overtime
FROM e WHERE regular_min IS DISTINCT FROM expected_regular OR overtime_min IS DISTINCT FROM expected_overtime
"""

STALE_LATE_ROWS_SQL = f"""
SELECT t.row_id, t.org_unit, t.employee_code, t.work_date, t.in_ts, t.late_min, d.tolerance_min
FROM timesheet t JOIN ({SHIFT_DEFS_SQL}) d ON d.org_unit = t.org_unit AND d.shift_code = t.shift_code
WHERE t.late_min IS NOT NULL AND t.in_ts IS NOT NULL AND d.tolerance_min IS NOT NULL
  AND t.in_ts <= t.work_date + to_seconds(coalesce({_tod("d.start_time")}, 0)) + to_minutes(d.tolerance_min)
"""

CROSS_ORG_UNIT_DAYS_SQL = """
SELECT employee_code, work_date, count(DISTINCT org_unit) AS org_units, count(*) AS rows,
       sum(regular_min) AS total_regular, max(regular_min) AS max_regular
FROM timesheet GROUP BY ALL HAVING count(DISTINCT org_unit) > 1
"""

FAILURE_LOG_SUMMARY_SQL = """
SELECT run_date, error_id, count(DISTINCT file_name) AS files, count(*) AS rows,
       count(DISTINCT employee_code) AS employees
FROM failure_log GROUP BY ALL
"""

IO_FLAG_PROFILE_SQL = """
SELECT io_flag,
  CASE WHEN upper(trim(io_flag)) IN ('I', 'IN') THEN 'I' WHEN upper(trim(io_flag)) IN ('O', 'OUT') THEN 'O' END AS direction,
  coalesce(length(io_flag) > 5, false) AS too_long, count(*) AS rows
FROM punches GROUP BY io_flag
"""

TOP_PUNCHING_BADGES_SQL = """
WITH c AS (SELECT employee_code, count(*) AS punches FROM punches WHERE employee_code IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (ORDER BY punches DESC, employee_code ASC) AS rank FROM c)
SELECT CAST(rank AS INT) AS rank, employee_code, punches,
       punches / (SELECT count(*) FROM punches) AS share
FROM r WHERE rank <= 10
"""

ABSENCE_REPORT_SQL = f"""
WITH rr AS ({RESOLVED_ROSTER_SQL})
SELECT rr.org_unit, rr.employee_code, rr.work_date, rr.shift_code FROM rr
WHERE rr.shift_code IS NOT NULL AND rr.shift_code <> 'OFF'
  AND rr.work_date BETWEEN (SELECT min(work_date) FROM timesheet) AND (SELECT max(work_date) FROM timesheet)
  AND rr.work_date NOT IN (SELECT holiday_date FROM holidays)
  AND NOT EXISTS (SELECT 1 FROM timesheet t WHERE t.employee_code = rr.employee_code AND t.work_date = rr.work_date)
"""

MONTHLY_ATTENDANCE_SUMMARY_SQL = """
SELECT employee_code, org_unit, CAST(date_trunc('month', work_date) AS DATE) AS month, count(*) AS days,
       coalesce(sum(regular_min), 0) AS regular_total, coalesce(sum(overtime_min), 0) AS overtime_total,
       count(late_min) AS late_days, count(*) FILTER (WHERE exception_status = 'EXMO') AS missed_out_days
FROM timesheet GROUP BY ALL
"""

ORG_UNIT_DAILY_HEADCOUNT_SQL = """
SELECT org_unit, work_date, count(DISTINCT employee_code) AS present,
       count(DISTINCT employee_code) FILTER (WHERE late_min IS NOT NULL) AS late,
       count(DISTINCT employee_code) FILTER (WHERE exception_status = 'EXMO') AS missed_out
FROM timesheet GROUP BY ALL
"""

LATE_ARRIVAL_RANKING_SQL = """
WITH e AS (
  SELECT org_unit, CAST(date_trunc('month', work_date) AS DATE) AS month, employee_code,
         count(DISTINCT work_date) AS late_days, sum(late_min) AS late_total
  FROM timesheet WHERE late_min IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY org_unit, month ORDER BY late_days DESC, late_total DESC,
                               employee_code ASC) AS rank FROM e
)
SELECT org_unit, month, CAST(rank AS INT) AS rank, employee_code, late_days, late_total FROM r WHERE rank <= 5
"""

OVERTIME_BY_ORG_UNIT_MONTH_SQL = """
WITH h AS (SELECT DISTINCT holiday_date FROM holidays)
SELECT org_unit, CAST(date_trunc('month', work_date) AS DATE) AS month,
       coalesce(sum(overtime_min), 0) AS overtime_total,
       coalesce(sum(overtime_min) FILTER (WHERE work_date IN (SELECT holiday_date FROM h)), 0) AS holiday_overtime,
       count(DISTINCT employee_code) FILTER (WHERE overtime_min > 0) AS employees
FROM timesheet GROUP BY ALL
"""

EXCEPTION_RATE_BY_ORG_UNIT_SQL = """
SELECT org_unit, exception_status, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY org_unit) AS share
FROM timesheet GROUP BY org_unit, exception_status
"""

HOLIDAY_WORK_REPORT_SQL = """
WITH h AS (SELECT holiday_date, min(holiday_name) AS holiday_name FROM holidays GROUP BY ALL)
SELECT h.holiday_date, h.holiday_name, t.org_unit, count(DISTINCT t.employee_code) AS employees,
       sum(t.overtime_min) AS overtime_total
FROM timesheet t JOIN h ON h.holiday_date = t.work_date GROUP BY ALL
"""

SHIFT_ADHERENCE_SQL = """
SELECT org_unit, shift_code, count(*) AS days, count(late_min) AS late_days,
       count(late_min) / count(*) AS late_share, avg(late_min) AS avg_late
FROM timesheet GROUP BY ALL
"""

ARRIVAL_TIME_HISTOGRAM_SQL = """
SELECT org_unit, CAST(hour(in_ts) AS INT) AS hour, count(*) AS arrivals
FROM timesheet WHERE in_ts IS NOT NULL GROUP BY ALL
"""

ROLLING_7DAY_MINUTES_SQL = """
WITH d AS (SELECT employee_code, work_date, sum(regular_min) AS day_total FROM timesheet GROUP BY ALL)
SELECT employee_code, work_date, day_total,
       sum(day_total) OVER w AS minutes_7d, count(*) OVER w AS days_7d
FROM d WINDOW w AS (PARTITION BY employee_code ORDER BY work_date
                    RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

LONGEST_WORK_STREAK_SQL = """
WITH d AS (SELECT DISTINCT employee_code, work_date FROM timesheet),
g AS (SELECT *, work_date - CAST(row_number() OVER (PARTITION BY employee_code ORDER BY work_date) AS INT) AS island FROM d),
s AS (SELECT employee_code, island, count(*) AS n, min(work_date) AS start FROM g GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY employee_code ORDER BY n DESC, start ASC) AS rn FROM s)
SELECT employee_code, CAST(n AS INT) AS streak_days, start AS streak_start FROM r WHERE rn = 1
"""

WEEKLY_HOURS_BREACH_SQL = """
WITH h AS (SELECT DISTINCT holiday_date FROM holidays)
SELECT employee_code, CAST(date_trunc('week', work_date) AS DATE) AS week_start,
       sum(coalesce(regular_min, 0) + CASE WHEN work_date IN (SELECT holiday_date FROM h)
                                          THEN coalesce(CAST(overtime_min AS BIGINT), 0) ELSE 0 END) AS minutes,
       count(DISTINCT work_date) AS days
FROM timesheet GROUP BY ALL
HAVING sum(coalesce(regular_min, 0) + CASE WHEN work_date IN (SELECT holiday_date FROM h)
                                          THEN coalesce(CAST(overtime_min AS BIGINT), 0) ELSE 0 END) > 2880
"""

PLANNED_VS_RECORDED_SHIFT_SQL = """
WITH rp AS (SELECT org_unit, employee_code, work_date, max(shift_code) AS planned FROM roster GROUP BY ALL)
SELECT t.org_unit, rp.planned, t.shift_code AS recorded, count(*) AS days
FROM timesheet t LEFT JOIN rp ON rp.org_unit = t.org_unit AND rp.employee_code = t.employee_code
 AND rp.work_date = t.work_date
GROUP BY ALL
"""

EMPLOYEE_DAILY_PUNCH_COUNTS_SQL = f"""
SELECT employee_code, work_date, count(*) AS punches, count(DISTINCT file_name) AS files, count(*) % 2 = 1 AS odd
FROM ({PUNCH_ROWS_SQL}) WHERE employee_code IS NOT NULL AND work_date IS NOT NULL GROUP BY ALL
"""

WORK_SESSIONS_SQL = f"""
WITH p AS (SELECT employee_code, punch_ts FROM ({PUNCH_ROWS_SQL}) WHERE employee_code IS NOT NULL AND punch_ts IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(punch_ts) OVER w IS NULL
                       OR epoch(punch_ts) - epoch(lag(punch_ts) OVER w) > 240 * 60 THEN 1 ELSE 0 END AS s
      FROM p WINDOW w AS (PARTITION BY employee_code ORDER BY punch_ts)),
n AS (SELECT *, sum(s) OVER (PARTITION BY employee_code ORDER BY punch_ts, s DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT employee_code, min(punch_ts) AS session_start, max(punch_ts) AS session_end, count(*) AS punches,
       CAST((CAST(epoch(max(punch_ts)) AS BIGINT) - CAST(epoch(min(punch_ts)) AS BIGINT)) // 60 AS BIGINT) AS minutes
FROM n GROUP BY employee_code, sid
"""

NET_WORKED_MINUTES_SQL = f"""
WITH p AS (
  SELECT DISTINCT employee_code, punch_ts,
    CASE WHEN upper(trim(io_flag)) IN ('I', 'IN') THEN 'I' WHEN upper(trim(io_flag)) IN ('O', 'OUT') THEN 'O' END AS dir
  FROM ({PUNCH_ROWS_SQL}) WHERE employee_code IS NOT NULL AND punch_ts IS NOT NULL
), q AS (
  SELECT *, CAST(punch_ts AS DATE) AS work_date FROM p WHERE dir IS NOT NULL
), l AS (
  SELECT *, lead(dir) OVER w AS nd, lead(punch_ts) OVER w AS nts, lag(dir) OVER w AS pd
  FROM q WINDOW w AS (PARTITION BY employee_code, work_date ORDER BY punch_ts, dir)
)
SELECT employee_code, work_date,
  count(*) FILTER (WHERE dir = 'I' AND nd = 'O') AS pairs,
  coalesce(sum(CAST(epoch(nts) AS BIGINT) - CAST(epoch(punch_ts) AS BIGINT)) FILTER (WHERE dir = 'I' AND nd = 'O') // 60, 0) AS net_min,
  count(*) FILTER (WHERE NOT ((dir = 'I' AND coalesce(nd = 'O', false)) OR (dir = 'O' AND coalesce(pd = 'I', false)))) AS unpaired
FROM l GROUP BY ALL
"""

OVERNIGHT_SHIFT_DAYS_SQL = f"""
WITH n AS (SELECT org_unit, employee_code, work_date FROM ({RESOLVED_ROSTER_SQL}) WHERE shift_code = 'NGT'),
p AS (SELECT employee_code, punch_ts FROM ({PUNCH_ROWS_SQL}) WHERE employee_code IS NOT NULL AND punch_ts IS NOT NULL)
SELECT n.org_unit, n.employee_code, n.work_date, min(p.punch_ts) AS in_ts, max(p.punch_ts) AS out_ts,
  CAST((CAST(epoch(max(p.punch_ts)) AS BIGINT) - CAST(epoch(min(p.punch_ts)) AS BIGINT)) // 60 AS BIGINT) AS worked_min,
  count(*) AS punches
FROM n JOIN p ON p.employee_code = n.employee_code
 AND p.punch_ts >= n.work_date + INTERVAL 18 HOUR AND p.punch_ts < n.work_date + INTERVAL 36 HOUR
GROUP BY ALL
"""

STREAMING_DAILY_HEADCOUNT_SQL = f"""
SELECT org_unit, work_date, count(DISTINCT employee_code) AS present, count(*) AS punches
FROM ({MATCH_ASSIGNMENTS_SQL}) GROUP BY ALL
"""

PROCESS_INCREMENT_SQL = BUILD_TIMESHEET_SQL

RESTATEMENT_DIFF_SQL = f"""
WITH r AS ({BACKFILL_TIMESHEET_SQL}),
j AS (
  SELECT t.row_id, t.org_unit, t.employee_code, t.work_date,
    [CASE WHEN t.in_ts IS DISTINCT FROM r.in_ts THEN {{'field': 'in_ts', 's': CAST(t.in_ts AS VARCHAR), 'n': CAST(r.in_ts AS VARCHAR)}} END,
     CASE WHEN t.out_ts IS DISTINCT FROM r.out_ts THEN {{'field': 'out_ts', 's': CAST(t.out_ts AS VARCHAR), 'n': CAST(r.out_ts AS VARCHAR)}} END,
     CASE WHEN t.regular_min IS DISTINCT FROM r.regular_min THEN {{'field': 'regular_min', 's': CAST(t.regular_min AS VARCHAR), 'n': CAST(r.regular_min AS VARCHAR)}} END,
     CASE WHEN t.overtime_min IS DISTINCT FROM r.overtime_min THEN {{'field': 'overtime_min', 's': CAST(t.overtime_min AS VARCHAR), 'n': CAST(r.overtime_min AS VARCHAR)}} END,
     CASE WHEN t.late_min IS DISTINCT FROM r.late_min THEN {{'field': 'late_min', 's': CAST(t.late_min AS VARCHAR), 'n': CAST(r.late_min AS VARCHAR)}} END,
     CASE WHEN t.early_min IS DISTINCT FROM r.early_min THEN {{'field': 'early_min', 's': CAST(t.early_min AS VARCHAR), 'n': CAST(r.early_min AS VARCHAR)}} END,
     CASE WHEN t.shift_code IS DISTINCT FROM r.shift_code THEN {{'field': 'shift_code', 's': t.shift_code, 'n': r.shift_code}} END,
     CASE WHEN t.exception_status IS DISTINCT FROM r.exception_status THEN {{'field': 'exception_status', 's': t.exception_status, 'n': r.exception_status}} END
    ] AS changes
  FROM timesheet t JOIN r ON r.org_unit = t.org_unit AND r.employee_code = t.employee_code AND r.work_date = t.work_date
), u AS (SELECT row_id, org_unit, employee_code, work_date, unnest(changes) AS c FROM j)
SELECT row_id, org_unit, employee_code, work_date, c.field AS field, c.s AS stored_value, c.n AS restated_value
FROM u WHERE c IS NOT NULL
"""

MISSED_EXIT_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT employee_code, work_date FROM timesheet WHERE exception_status = 'EXMO'),
g AS (SELECT *, work_date - CAST(row_number() OVER (PARTITION BY employee_code ORDER BY work_date) AS INT) AS island FROM d)
SELECT employee_code, min(work_date) AS streak_start, max(work_date) AS streak_end, CAST(count(*) AS INT) AS days
FROM g GROUP BY employee_code, island HAVING count(*) >= 2
"""

ASSIGNMENT_TRANSFERS_SQL = """
WITH a AS (
  SELECT DISTINCT employee_code, org_unit, valid_from, coalesce(valid_to, DATE '9999-12-31') AS valid_to
  FROM assignments WHERE auth_status = 'A' AND valid_from IS NOT NULL
    AND (valid_to IS NULL OR valid_to >= valid_from)
), f AS (
  SELECT *, CASE WHEN max(valid_to) OVER (PARTITION BY employee_code, org_unit ORDER BY valid_from, valid_to
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1 >= valid_from
                 THEN 0 ELSE 1 END AS new_span
  FROM a
), s AS (
  SELECT *, sum(new_span) OVER (PARTITION BY employee_code, org_unit ORDER BY valid_from, valid_to
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS span
  FROM f
), m AS (
  SELECT employee_code, org_unit, min(valid_from) AS valid_from, max(valid_to) AS valid_to FROM s
  GROUP BY employee_code, org_unit, span
), l AS (
  SELECT m.employee_code, e.org_unit AS from_org_unit, e.valid_to AS left_on,
         m.org_unit AS to_org_unit, m.valid_from AS joined_on
  FROM m JOIN m e ON e.employee_code = m.employee_code
    AND (e.valid_from, e.org_unit, e.valid_to) < (m.valid_from, m.org_unit, m.valid_to)
  QUALIFY row_number() OVER (PARTITION BY m.employee_code, m.valid_from, m.org_unit, m.valid_to
                             ORDER BY e.valid_to DESC, e.org_unit DESC) = 1
)
SELECT employee_code, from_org_unit, to_org_unit, left_on, joined_on,
       CAST(date_diff('day', left_on, joined_on) - 1 AS INT) AS gap_days
FROM l WHERE to_org_unit IS NOT NULL AND to_org_unit <> from_org_unit AND joined_on > left_on
"""

BADGE_SHARING_DAYS_SQL = f"""
WITH p AS (
  SELECT DISTINCT employee_code, punch_ts,
         CAST(nullif(regexp_extract(file_name, '_([0-9]+)[A-Za-z]*\\.csv$', 1), '') AS INT) AS gate_unit
  FROM ({PUNCH_ROWS_SQL}) WHERE employee_code IS NOT NULL AND punch_ts IS NOT NULL
), q AS (
  SELECT *, lag(punch_ts) OVER w AS prev_ts, lag(gate_unit) OVER w AS prev_unit
  FROM p WHERE gate_unit IS NOT NULL
  WINDOW w AS (PARTITION BY employee_code ORDER BY punch_ts, gate_unit)
)
SELECT employee_code, CAST(punch_ts AS DATE) AS work_date, count(*) AS events,
       min(punch_ts) AS first_event, max(punch_ts) AS last_event
FROM q WHERE prev_unit IS NOT NULL AND prev_unit <> gate_unit
  AND CAST(epoch(punch_ts) AS BIGINT) - CAST(epoch(prev_ts) AS BIGINT) <= 300
GROUP BY ALL
"""

PUNCH_ARCHIVE_SQL = f"""
WITH r AS (
  SELECT *, CASE WHEN upper(trim(io_flag)) IN ('I', 'IN') THEN 'I' WHEN upper(trim(io_flag)) IN ('O', 'OUT') THEN 'O' END AS way
  FROM ({PUNCH_ROWS_SQL}) WHERE error_id IS NULL AND employee_code IS NOT NULL AND work_date IS NOT NULL
)
SELECT employee_code, punch_ts, work_date, CASE WHEN count(DISTINCT way) = 1 THEN max(way) END AS direction,
       count(*) AS copies, min(file_name) AS first_file, max(file_name) AS last_file
FROM r GROUP BY employee_code, punch_ts, work_date
"""

ATTENDANCE_REGISTER_SQL = f"""
WITH t AS (SELECT org_unit, employee_code, work_date, max(exception_status) AS status FROM timesheet GROUP BY ALL),
k AS (
  SELECT org_unit, employee_code, work_date FROM t
  UNION SELECT org_unit, employee_code, work_date FROM roster
  WHERE work_date BETWEEN (SELECT min(work_date) FROM timesheet) AND (SELECT max(work_date) FROM timesheet)
), m AS (
  SELECT k.*, CASE WHEN t.status IS NOT NULL THEN t.status
    WHEN k.work_date IN (SELECT holiday_date FROM holidays) THEN 'HOL'
    WHEN coalesce(r.shift_code, 'OFF') = 'OFF' THEN 'OFF'
    WHEN EXISTS (SELECT 1 FROM timesheet o WHERE o.employee_code = k.employee_code AND o.work_date = k.work_date) THEN 'ELSE'
    ELSE 'EXAB' END AS mark
  FROM k LEFT JOIN t USING (org_unit, employee_code, work_date)
  LEFT JOIN ({RESOLVED_ROSTER_SQL}) r USING (org_unit, employee_code, work_date)
), months AS (SELECT DISTINCT org_unit, employee_code, CAST(date_trunc('month', work_date) AS DATE) AS month FROM m),
days AS (SELECT *, unnest(generate_series(month, last_day(month), INTERVAL 1 DAY)) AS day FROM months)
SELECT d.org_unit, d.employee_code, d.month, list(m.mark ORDER BY d.day) AS marks,
       count(*) FILTER (WHERE m.mark IN ('EXOK', 'EXMO', 'EXMI')) AS present_days,
       count(*) FILTER (WHERE m.mark = 'EXAB') AS absent_days
FROM days d LEFT JOIN m ON m.org_unit = d.org_unit AND m.employee_code = d.employee_code AND m.work_date = d.day
GROUP BY ALL
"""

PLANNED_SHIFTS_SQL = f"""
SELECT r.org_unit, r.employee_code, r.work_date, d.tolerance_min,
       r.work_date + to_seconds({_tod("d.start_time")}) AS s0,
       r.work_date + to_seconds({_tod("d.end_time")} + CASE WHEN d.end_time <= d.start_time THEN 86400 ELSE 0 END) AS s1
FROM ({RESOLVED_ROSTER_SQL}) r JOIN ({SHIFT_DEFS_SQL}) d ON d.org_unit = r.org_unit AND d.shift_code = r.shift_code
WHERE d.start_time IS NOT NULL AND d.end_time IS NOT NULL
"""


def _minutes(start: str, end: str) -> str:
    return f"CAST((CAST(epoch({end}) AS BIGINT) - CAST(epoch({start}) AS BIGINT)) // 60 AS INT)"


SHIFT_DAY_TIMESHEET_SQL = f"""
WITH p AS (
  SELECT DISTINCT employee_code, work_date AS day, punch_ts FROM ({PUNCH_ROWS_SQL})
  WHERE error_id IS NULL AND employee_code IS NOT NULL AND work_date IS NOT NULL
), s AS ({PLANNED_SHIFTS_SQL}),
a AS (SELECT DISTINCT org_unit, employee_code FROM assignments WHERE auth_status = 'A'),
c AS (
  SELECT a.org_unit, p.employee_code, coalesce(s.work_date, p.day) AS work_date, p.punch_ts,
         row_number() OVER (PARTITION BY a.org_unit, p.employee_code, p.punch_ts
                            ORDER BY greatest(0, epoch(s.s0) - epoch(p.punch_ts), epoch(p.punch_ts) - epoch(s.s1)), s.s0) AS rn
  FROM p JOIN a ON a.employee_code = p.employee_code
  LEFT JOIN s ON s.org_unit = a.org_unit AND s.employee_code = p.employee_code
   AND p.punch_ts BETWEEN s.s0 - INTERVAL 4 HOUR AND s.s1 + INTERVAL 4 HOUR
), g AS (
  SELECT org_unit, employee_code, work_date, min(punch_ts) AS in_ts, max(punch_ts) AS out_ts FROM c WHERE rn = 1 GROUP BY ALL
), m AS (
  SELECT g.*, r.shift_code, s.s0, s.s1, s.tolerance_min AS tol, {_minutes("g.in_ts", "g.out_ts")} AS worked,
         {_minutes("s.s0", "s.s1")} AS planned, g.work_date IN (SELECT holiday_date FROM holidays) AS hol
  FROM g LEFT JOIN ({RESOLVED_ROSTER_SQL}) r USING (org_unit, employee_code, work_date)
  LEFT JOIN s USING (org_unit, employee_code, work_date)
  WHERE EXISTS (SELECT 1 FROM assignments x WHERE x.org_unit = g.org_unit AND x.employee_code = g.employee_code
                AND x.auth_status = 'A' AND g.work_date >= x.valid_from AND g.work_date <= coalesce(x.valid_to, g.work_date))
)
SELECT org_unit, employee_code, work_date, in_ts, out_ts, CASE WHEN hol THEN 0 ELSE worked END AS regular_min,
       CAST(CASE WHEN hol THEN worked WHEN worked > planned THEN worked - planned END AS DECIMAL(15,4)) AS overtime_min,
       CASE WHEN in_ts > s0 + to_minutes(tol) THEN {_minutes("s0", "in_ts")} END AS late_min,
       CASE WHEN s1 < out_ts - to_minutes(tol) THEN {_minutes("out_ts", "s1")} END AS early_min,
       shift_code, CASE WHEN in_ts = out_ts THEN 'EXMO' ELSE 'EXOK' END AS exception_status
FROM m
"""

STAFFING_COVERAGE_SQL = f"""
WITH s AS (SELECT * FROM ({PLANNED_SHIFTS_SQL}) WHERE work_date NOT IN (SELECT holiday_date FROM holidays)),
h AS (
  SELECT unnest(generate_series(min({FILE_DATE_SQL})::TIMESTAMP, max({FILE_DATE_SQL}) + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS hour_start
  FROM punches
), x AS (
  SELECT s.org_unit, h.hour_start, s.employee_code, 1 AS planned FROM s JOIN h ON s.s0 < h.hour_start + INTERVAL 1 HOUR AND s.s1 > h.hour_start
  UNION ALL
  SELECT d.org_unit, h.hour_start, d.employee_code, 0 FROM ({SHIFT_DAY_TIMESHEET_SQL}) d
  JOIN h ON d.in_ts < h.hour_start + INTERVAL 1 HOUR AND d.out_ts >= h.hour_start
), c AS (
  SELECT org_unit, hour_start, count(DISTINCT employee_code) FILTER (WHERE planned = 1) AS planned,
         count(DISTINCT employee_code) FILTER (WHERE planned = 0) AS present FROM x GROUP BY ALL
)
SELECT *, planned - present AS gap FROM c
"""

_VALUES = ["in_ts", "out_ts", "regular_min", "overtime_min", "late_min", "early_min", "shift_code", "exception_status"]
TIMESHEET_HISTORY_SQL = f"""
WITH f AS (SELECT * FROM ({FILE_DAYS_SQL})),
e AS (
  SELECT {KEY}, row_id AS stored_row_id, NULL AS from_file, {", ".join(_VALUES)} FROM timesheet
  UNION ALL
  SELECT f.org_unit, f.employee_code, f.work_date, t.row_id, f.file_name, {", ".join("f." + c for c in _VALUES)}
  FROM f LEFT JOIN timesheet t ON t.org_unit = f.org_unit AND t.employee_code = f.employee_code AND t.work_date = f.work_date
), s AS (
  SELECT {KEY}, stored_row_id, from_file, {", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in _VALUES)}
  FROM e WINDOW w AS (PARTITION BY {KEY}, stored_row_id ORDER BY from_file NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), b AS (
  SELECT *, row_number() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _VALUES)} AS changed
  FROM s WINDOW w AS (PARTITION BY {KEY}, stored_row_id ORDER BY from_file NULLS FIRST)
)
SELECT {KEY}, stored_row_id, CAST(row_number() OVER w AS INT) AS version, from_file, lead(from_file) OVER w AS to_file, {", ".join(_VALUES)}
FROM b WHERE changed WINDOW w AS (PARTITION BY {KEY}, stored_row_id ORDER BY from_file NULLS FIRST)
"""

# The failure log as one batch: real day-first dates are read as such, rows still invalid stay out.
CORRECTED_ROWS_SQL = """
SELECT employee_code, attendance_time, io_flag, file_name,
       CASE WHEN regexp_full_match(trim(attendance_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN coalesce(strftime(try_strptime(trim(attendance_date), '%d/%m/%Y'), '%Y-%m-%d'), attendance_date)
            ELSE attendance_date END AS attendance_date
FROM failure_log
"""
REPLAY_ROWS_SQL = f"SELECT * FROM ({PUNCH_ROWS_SQL.replace('FROM punches', f'FROM ({CORRECTED_ROWS_SQL})')}) WHERE error_id IS NULL"
REPLAY_FAILED_BATCHES_SQL = upsert_sql(days_sql(REPLAY_ROWS_SQL), "replay", RUN_DATE)

# Everyone present is counted at each arrival, where any peak lies.
PEAK_OCCUPANCY_SQL = f"""
WITH e AS (
  SELECT DISTINCT org_unit, employee_code, in_ts, out_ts,
         CAST(unnest(generate_series(date_trunc('day', in_ts), date_trunc('day', out_ts), INTERVAL 1 DAY)) AS DATE) AS day
  FROM ({SHIFT_DAY_TIMESHEET_SQL})
), i AS (SELECT DISTINCT org_unit, day, greatest(in_ts, CAST(day AS TIMESTAMP)) AS ts FROM e),
n AS (
  SELECT i.org_unit, i.day, i.ts, count(DISTINCT e.employee_code) AS present
  FROM i JOIN e ON e.org_unit = i.org_unit AND e.day = i.day AND i.ts BETWEEN e.in_ts AND e.out_ts GROUP BY ALL
), r AS (SELECT *, row_number() OVER (PARTITION BY org_unit, day ORDER BY present DESC, ts) AS rn FROM n)
SELECT r.org_unit, r.day, r.present AS peak, r.ts AS peak_ts,
       (SELECT count(DISTINCT employee_code) FROM e WHERE e.org_unit = r.org_unit AND e.day = r.day) AS staff
FROM r WHERE rn = 1
"""

SHORT_REST_PERIODS_SQL = f"""
WITH p AS (SELECT DISTINCT employee_code AS e, in_ts AS a, out_ts AS b FROM ({SHIFT_DAY_TIMESHEET_SQL}) WHERE out_ts > in_ts),
r AS (
  SELECT x.e, x.b, min(y.a) AS next FROM (SELECT DISTINCT e, b FROM p) x JOIN p y ON y.e = x.e AND y.a > x.b
  WHERE NOT EXISTS (SELECT 1 FROM p z WHERE z.e = x.e AND z.a <= x.b AND z.b > x.b) GROUP BY ALL
)
SELECT e AS employee_code, b AS rest_start, next AS rest_end, CAST(trunc((epoch(next) - epoch(b)) / 60) AS INT) AS rest_min
FROM r WHERE epoch(next) - epoch(b) < 39600
"""

LIKELY_BADGE_OWNERS_SQL = f"""
WITH d AS (SELECT DISTINCT employee_code AS e, work_date AS w FROM ({PUNCH_ROWS_SQL}) WHERE error_id IS NULL AND employee_code IS NOT NULL),
c AS (SELECT DISTINCT employee_code AS c FROM assignments),
u AS (SELECT DISTINCT e FROM d WHERE e NOT IN (SELECT c FROM c))
SELECT u.e AS employee_code, c.c AS candidate_code, count(d.w) AS days,
       count(d.w) FILTER (WHERE NOT EXISTS (SELECT 1 FROM d b WHERE b.e = c.c AND b.w = d.w)) AS free_days
FROM u JOIN c ON levenshtein(u.e, c.c) = 1 JOIN d ON d.e = u.e GROUP BY ALL
"""

ASSIGNMENT_TIMELINE_SQL = """
WITH a AS (
  SELECT employee_code AS e, org_unit AS o, valid_from AS f, coalesce(valid_to, DATE '9999-12-31') AS t
  FROM assignments WHERE auth_status = 'A' AND (valid_to IS NULL OR valid_to >= valid_from)
), c AS (SELECT e, f AS c FROM a UNION SELECT e, CAST(t + INTERVAL 1 DAY AS DATE) FROM a WHERE t < DATE '9999-12-31'),
s AS (SELECT e, c, lead(c) OVER (PARTITION BY e ORDER BY c) AS stop FROM c),
l AS (
  SELECT s.e, s.c, s.stop, list_sort(list(DISTINCT a.o)) AS units FROM s JOIN a ON a.e = s.e AND s.c BETWEEN a.f AND a.t GROUP BY ALL
), g AS (
  SELECT *, CASE WHEN lag(stop) OVER w = c AND lag(units) OVER w = units THEN 0 ELSE 1 END AS opens FROM l WINDOW w AS (PARTITION BY e ORDER BY c)
), h AS (SELECT *, sum(opens) OVER (PARTITION BY e ORDER BY c) AS run FROM g)
SELECT e AS employee_code, min(c) AS valid_from,
       CASE WHEN NOT bool_or(stop IS NULL) THEN CAST(max(stop) - INTERVAL 1 DAY AS DATE) END AS valid_to, any_value(units) AS org_units
FROM h GROUP BY e, run
"""

PAYROLL_ADJUSTMENTS_SQL = f"""
WITH n AS ({MONTHLY_ATTENDANCE_SUMMARY_SQL.replace("FROM timesheet", f"FROM ({BUILD_TIMESHEET_SQL})")}), p AS ({MONTHLY_ATTENDANCE_SUMMARY_SQL})
SELECT n.*, n.days - coalesce(p.days, 0) AS days_change, n.regular_total - coalesce(p.regular_total, 0) AS regular_change,
       n.overtime_total - coalesce(p.overtime_total, 0) AS overtime_change
FROM n LEFT JOIN p ON p.employee_code = n.employee_code AND p.org_unit = n.org_unit AND p.month = n.month
"""

REMEASURE_TIMESHEET_SQL = f"""
WITH r AS (SELECT org_unit, employee_code, work_date, max(shift_code) AS code FROM roster GROUP BY ALL),
o AS (
  SELECT t.row_id, o.shift_code AS code, row_number() OVER (PARTITION BY t.row_id ORDER BY o.valid_from DESC, o.shift_code DESC NULLS LAST) AS rn
  FROM timesheet t JOIN shift_overrides o ON o.org_unit = t.org_unit AND o.employee_code = t.employee_code AND t.work_date BETWEEN o.valid_from AND o.valid_to
), x AS (
  SELECT t.*, coalesce(CASE WHEN o.row_id IS NOT NULL THEN o.code ELSE r.code END, t.shift_code) AS code
  FROM timesheet t LEFT JOIN r ON r.org_unit = t.org_unit AND r.employee_code = t.employee_code AND r.work_date = t.work_date
  LEFT JOIN o ON o.row_id = t.row_id AND o.rn = 1
), d AS (
  SELECT x.*, x.work_date IN (SELECT holiday_date FROM holidays) AS hol, s.tolerance_min AS tol,
         CASE WHEN s.start_time IS NOT NULL AND s.end_time IS NOT NULL THEN ({_tod("s.end_time")} - {_tod("s.start_time")}) // 60 END AS len,
         CASE WHEN s.org_unit IS NOT NULL THEN epoch(CAST(x.work_date AS TIMESTAMP)) + coalesce({_tod("s.start_time")}, 0) END AS s0,
         CASE WHEN s.org_unit IS NOT NULL THEN epoch(CAST(x.work_date AS TIMESTAMP)) + coalesce({_tod("s.end_time")}, 0) END AS s1,
         epoch(x.in_ts) AS i, epoch(x.out_ts) AS u
  FROM x LEFT JOIN ({SHIFT_DEFS_SQL}) s ON s.org_unit = x.org_unit AND s.shift_code = x.code
), m AS (
  SELECT *, CAST(trunc((coalesce(u, i) - i) / 60) AS INT) AS worked,
         CASE WHEN i > s0 + 60 * tol THEN CAST(trunc((i - s0) / 60) AS INT) END AS late,
         CASE WHEN s1 < u - 60 * tol THEN CAST(trunc((s1 - u) / 60) AS INT) END AS early,
         CASE WHEN i IS NULL AND u IS NULL AND code <> 'OFF' THEN 'EXAB' WHEN u IS NULL OR u = i THEN 'EXMO' WHEN i IS NULL THEN 'EXMI' ELSE 'EXOK' END AS status
  FROM d
), f AS (
  SELECT *, CASE WHEN hol THEN 0 ELSE worked END AS regular,
         CAST(CASE WHEN hol THEN worked WHEN worked > len THEN worked - len END AS DECIMAL(15,4)) AS overtime FROM m
)
SELECT row_id, org_unit, employee_code, work_date, code AS shift_code, regular AS regular_min, overtime AS overtime_min, late AS late_min,
       early AS early_min, status AS exception_status,
       EXISTS (SELECT 1 FROM assignments a WHERE a.auth_status = 'A' AND a.org_unit = f.org_unit AND a.employee_code = f.employee_code
               AND f.work_date >= a.valid_from AND (a.valid_to IS NULL OR f.work_date <= a.valid_to)) AS authorised,
       (code, regular, overtime, late, early, status) IS DISTINCT FROM
       (shift_code, regular_min, overtime_min, late_min, early_min, exception_status) AS changed
FROM f
"""
