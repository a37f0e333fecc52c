"""Expected payroll query results in DuckDB SQL. ``history_id`` is omitted because its order is only partly defined."""

from tillworks.plans.expected_sql import build_with_clause

_RATE_CHANGE_CTES = """
elements AS (
    SELECT e.id AS filed_by, rate_changes_at AS filed_at, CAST(j.key AS INT) AS element,
        lower(j.value ->> 'employee_id') AS target, j.value ->> 'rate_change' AS change
    FROM employees e, json_each(
        CASE WHEN json_valid(rate_changes) THEN if(json_type(rate_changes) = 'ARRAY', rate_changes, NULL) END
    ) j
),
changes AS (
    SELECT id, filed_at, TRY_CAST(change AS BIGINT) AS percent,
        row_number() OVER (PARTITION BY id ORDER BY filed_at NULLS LAST, filed_by, element) AS step
    FROM elements JOIN employees ON lower(id) = target
    WHERE filed_by NOT IN (
        SELECT filed_by FROM elements
        WHERE (regexp_full_match(target, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
            AND regexp_full_match(change, '[+-]?[0-9]+') AND TRY_CAST(change AS INT) IS NOT NULL) IS NOT TRUE
    )
),
steps AS (
    SELECT id, CAST(0 AS BIGINT) AS step, CAST(rate AS BIGINT) AS rate, DATE '2020-12-26' AS from_date FROM employees
    UNION ALL
    SELECT s.id, c.step, rate + rate * percent // 100, coalesce(CAST(filed_at AS DATE), DATE '2023-06-15')
    FROM steps s JOIN changes c ON c.id = s.id AND c.step = s.step + 1
),
changed AS (SELECT id, arg_max(rate, step) AS rate, max(step) AS changes FROM steps GROUP BY id)"""

_VALIDATED_LOGS_CTE = """
judged AS (
    SELECT log_id, employee_id, project_id, work_date, work_hours, is_paid,
        CASE WHEN NOT is_active THEN 'project_closed'
            WHEN work_hours < 1 OR work_hours > 24 THEN 'invalid_hours' ELSE 'accepted' END AS outcome,
        CASE WHEN outcome = 'accepted' THEN coalesce(
            work_hours > 16 OR work_date > CAST(logged_at AS DATE) OR work_date < CAST(logged_at AS DATE) - 7, false
        ) END AS required_review
    FROM work_logs LEFT JOIN projects ON id = project_id
)"""

SALARY = """CAST(
    CASE WHEN worked_hours > 160 THEN rate * (160 + 1.25 * (worked_hours - 160)) ELSE rate * worked_hours END
    AS DECIMAL(18,2)
)"""

_PAYABLE_IN_MAY_FILTER = "required_review = false AND is_paid = false AND date_trunc('month', work_date) = DATE '2023-05-01'"


def _rate_indexation_sql(table: str) -> str:
    return f"""
    SELECT id, rate AS old_rate,
        rate + CAST(rate AS BIGINT) * if(rate * count(rate) OVER () < sum(rate) OVER (), 12, 10) // 100 AS rate
    FROM {table}"""


def _build_project_closure_ctes(logs_table: str) -> str:
    return f"""
closing AS (
    SELECT id AS project_id, CAST(close_requested_at AS DATE) AS closed_on, CAST(least(16, greatest(0, coalesce(
        3 * (estimated_time - sum(work_hours)) // nullif(4 * count(employee_id), 0), 0
    ))) AS INT) AS bonus
    FROM projects LEFT JOIN {logs_table} l ON l.project_id = id
    WHERE close_requested_at IS NOT NULL AND is_active IS NOT FALSE
    GROUP BY id, close_requested_at, estimated_time
),
bonuses AS (
    SELECT DISTINCT project_id, employee_id, closed_on AS work_date, bonus AS work_hours
    FROM closing JOIN {logs_table} USING (project_id) WHERE bonus > 0
)"""


def _build_quarter_ctes(number: int) -> str:
    """Build CTEs for the rates after a quarter's changes and after quarter-end indexation. Quarter 0 is Q1 2021."""
    quarter_expr = "coalesce(greatest(0, least(9, date_diff('quarter', TIMESTAMP '2021-01-01', filed_at))), 9)"
    return f"""
before{number} AS MATERIALIZED (
    SELECT id, times_below_mean,
        list_reduce(list_prepend(rate, coalesce(percents, [])), lambda r, p: r + r * p // 100) AS rate
    FROM indexed{number} LEFT JOIN (
        SELECT id, list(percent ORDER BY step) AS percents FROM changes WHERE {quarter_expr} = {number} GROUP BY id
    ) USING (id)
),
indexed{number + 1} AS (
    SELECT id, times_below_mean + if(below, 1, 0) AS times_below_mean, rate + rate * if(below, 4, 2) // 100 AS rate
    FROM (SELECT *, rate * count(rate) OVER () < sum(rate) OVER () AS below FROM before{number})
)"""


APPLY_RATE_CHANGES = f"""{build_with_clause(_RATE_CHANGE_CTES)}
SELECT id, e.rate AS old_rate, c.rate, changes FROM employees e JOIN changed c USING (id)"""

INDEX_RATES = _rate_indexation_sql("employees")

RATE_HISTORY = f"""{build_with_clause(_RATE_CHANGE_CTES)}
SELECT id AS employee_id, CAST(step AS INT) AS step, rate, from_date FROM steps WHERE rate IS NOT NULL"""

_INITIAL_RATES_CTE = "indexed0 AS (SELECT id, 0 AS times_below_mean, CAST(rate AS BIGINT) AS rate FROM employees)"

RATE_REPLAY_WITH_INDEXATION = f"""{build_with_clause(_RATE_CHANGE_CTES, _INITIAL_RATES_CTE, *map(_build_quarter_ctes, range(10)))}
SELECT id, rate, times_below_mean FROM before9"""

LOG_WORK = (
    f"{build_with_clause(_VALIDATED_LOGS_CTE)} SELECT * EXCLUDE (is_paid) FROM judged"
)

REPEATED_TIME_ENTRIES = """
SELECT employee_id, project_id, work_date, work_hours, min(log_id) AS first_log_id, count(*) AS submissions,
    count(*) FILTER (is_paid) AS paid, count(*) FILTER (required_review = false AND is_paid = false) AS payable,
    work_hours * (greatest(paid + payable, 1) - greatest(paid, 1)) AS excess_hours
FROM work_logs
WHERE employee_id IS NOT NULL AND project_id IS NOT NULL AND work_date IS NOT NULL AND work_hours IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(*) > 1"""

CLOSE_PROJECTS = f"""{build_with_clause(_build_project_closure_ctes("work_logs"))}
SELECT project_id, 'bonus' AS outcome, employee_id, work_date, work_hours FROM bonuses
UNION ALL SELECT project_id, 'closed', NULL, NULL, NULL FROM closing WHERE bonus = 0
UNION ALL SELECT id, 'rejected', NULL, NULL, NULL
    FROM projects WHERE close_requested_at IS NOT NULL AND NOT is_active"""

_TIMED_LOG_CTES = """
timed AS (
    SELECT l.*, CASE WHEN NOT is_active OR logged_at >= close_requested_at THEN 'closed'
        WHEN work_hours < 1 OR work_hours > 24 THEN 'hours' ELSE 'accepted' END AS outcome
    FROM work_logs l JOIN projects ON id = project_id
),
accepted AS (SELECT * FROM timed WHERE outcome = 'accepted')"""

REPLAY_WORK_AND_CLOSURES = f"""{build_with_clause(_TIMED_LOG_CTES, _build_project_closure_ctes("accepted"))}
SELECT id AS project_id,
    (SELECT count(*) FROM accepted a WHERE a.project_id = id) AS accepted,
    (SELECT count(*) FROM timed t WHERE t.project_id = id AND outcome = 'closed') AS rejected_closed,
    (SELECT count(*) FROM timed t WHERE t.project_id = id AND outcome = 'hours') AS rejected_hours,
    CAST(coalesce((SELECT sum(work_hours) FROM accepted a WHERE a.project_id = id), 0) AS BIGINT) AS accepted_hours,
    coalesce((SELECT c.bonus FROM closing c WHERE c.project_id = id), 0) AS bonus,
    (SELECT count(*) FROM bonuses b WHERE b.project_id = id) AS bonus_logs
FROM projects"""

TOP_PROJECT_WORKERS = """
SELECT project_id,
    CAST(row_number() OVER (
        PARTITION BY project_id ORDER BY sum(l.work_hours) DESC NULLS FIRST, name NULLS LAST
    ) AS INT) AS place,
    name AS employee, CAST(sum(l.work_hours) AS BIGINT) AS work_hours
FROM work_logs l JOIN employees ON id = employee_id WHERE project_id IS NOT NULL
GROUP BY project_id, name QUALIFY place <= 3"""

PROJECT_BUDGET_BURN = """
SELECT p.id AS project_id, estimated_time, CAST(coalesce(sum(work_hours), 0) AS BIGINT) AS logged_hours,
    count(DISTINCT employee_id) AS workers,
    CAST(coalesce(sum(CAST(work_hours AS BIGINT) * rate), 0) AS BIGINT) AS labour_cost,
    min(work_date) FILTER (so_far > estimated_time) AS overrun_date
FROM projects p
LEFT JOIN (
    SELECT *, sum(work_hours) OVER (PARTITION BY project_id ORDER BY work_date NULLS LAST) AS so_far FROM work_logs
) l ON l.project_id = p.id
LEFT JOIN employees e ON e.id = employee_id
GROUP BY p.id, estimated_time"""

PERIOD_SALARY = f"""
SELECT id, worked_hours, {SALARY} AS salary
FROM (
    SELECT id, rate, CAST(sum(work_hours) AS BIGINT) AS worked_hours
    FROM work_logs JOIN employees ON id = employee_id WHERE {_PAYABLE_IN_MAY_FILTER} GROUP BY id, rate
)"""

SALARY_AT_HISTORIC_RATES = f"""{build_with_clause(_RATE_CHANGE_CTES)}
SELECT employee_id, month, CAST(sum(work_hours) AS BIGINT) AS worked_hours, CAST(sum(
    rate * (work_hours + 0.25 * (greatest(so_far, 160) - greatest(so_far - work_hours, 160)))
) AS DECIMAL(18,2)) AS salary
FROM (
    SELECT *, CAST(sum(work_hours) OVER (PARTITION BY employee_id, month ORDER BY work_date, log_id) AS INT) AS so_far
    FROM (
        SELECT log_id, employee_id, work_date, work_hours, CAST(date_trunc('month', work_date) AS DATE) AS month,
            arg_max(rate, step) AS rate
        FROM work_logs JOIN steps ON id = employee_id AND from_date <= work_date AND rate IS NOT NULL
        WHERE required_review = false AND is_paid = false AND work_hours IS NOT NULL
        GROUP BY ALL
    )
)
GROUP BY employee_id, month"""

_ACCEPTED_LOGS_CTE = "accepted AS (SELECT * FROM judged WHERE outcome = 'accepted')"

PAYROLL_MONTH_CLOSE = f"""{build_with_clause(_RATE_CHANGE_CTES, _VALIDATED_LOGS_CTE, _ACCEPTED_LOGS_CTE, _build_project_closure_ctes("accepted"))}
SELECT *, {SALARY} AS salary
FROM (
    SELECT id, rate, CAST(sum(work_hours) AS BIGINT) AS worked_hours, CAST(sum(bonus) AS BIGINT) AS bonus_hours
    FROM (
        SELECT employee_id, work_date, work_hours, required_review, is_paid, 0 AS bonus FROM accepted
        UNION ALL SELECT employee_id, work_date, work_hours, false, false, work_hours FROM bonuses
    )
    JOIN ({_rate_indexation_sql("changed")}) ON id = employee_id
    WHERE {_PAYABLE_IN_MAY_FILTER} GROUP BY id, rate
)"""


def _month_number_sql(time_column: str) -> str:
    return f"coalesce(greatest(3, least(6, date_diff('month', TIMESTAMP '2022-12-01', {time_column}))), 6)"


def _build_month_end_ctes(number: int) -> str:
    """Build the CTE for the rates after a month's changes and, in April, the subsequent indexation."""
    indexation_percent = (
        "if(rate * count(rate) OVER () < sum(rate) OVER (), 12, 10)"
        if number == 4
        else "0"
    )
    return f"""
after{number} AS MATERIALIZED (
    SELECT {number} AS number, id, rate + rate * {indexation_percent} // 100 AS rate, writes + {int(number == 4)} AS writes
    FROM (
        SELECT id, writes + coalesce(len(percents), 0) AS writes,
            list_reduce(list_prepend(rate, coalesce(percents, [])), lambda r, p: r + r * p // 100) AS rate
        FROM after{number - 1} LEFT JOIN (
            SELECT id, list(percent ORDER BY step) AS percents
            FROM changes WHERE {_month_number_sql("filed_at")} = {number} GROUP BY id
        ) USING (id)
    )
)"""


_MONTHLY_CTES = f"""
after2 AS (SELECT id, CAST(rate AS BIGINT) AS rate, 1 AS writes FROM employees),
taken AS (
    SELECT j.*, {_month_number_sql("logged_at")} AS number
    FROM judged j JOIN work_logs USING (log_id) LEFT JOIN projects ON id = j.project_id
    WHERE outcome = 'accepted' AND {_month_number_sql("logged_at")} <= {_month_number_sql("close_requested_at")}
)"""

_MONTH_END_CTES = [_build_month_end_ctes(number) for number in range(3, 7)]

PAYROLL_CONSECUTIVE_MONTHS = f"""{build_with_clause(_RATE_CHANGE_CTES, _VALIDATED_LOGS_CTE, _MONTHLY_CTES, _build_project_closure_ctes("taken"), *_MONTH_END_CTES)}
SELECT make_date(2023, number, 1) AS month, id, rate, CAST(if(rate IS NULL, 0, writes) AS BIGINT) AS history_rows,
    worked_hours, coalesce(bonus_hours, 0) AS bonus_hours, {SALARY} AS salary
FROM (FROM after3 UNION ALL FROM after4 UNION ALL FROM after5 UNION ALL FROM after6)
LEFT JOIN (
    SELECT number, employee_id AS id,
        CAST(sum(work_hours) AS BIGINT) AS worked_hours, CAST(sum(bonus) AS BIGINT) AS bonus_hours
    FROM (
        SELECT number, employee_id, work_date, work_hours, 0 AS bonus
        FROM taken WHERE required_review = false AND is_paid = false
        UNION ALL SELECT {_month_number_sql("work_date")}, employee_id, work_date, work_hours, work_hours FROM bonuses
    )
    WHERE date_trunc('month', work_date) = make_date(2023, number, 1) GROUP BY 1, 2
) USING (number, id)"""
