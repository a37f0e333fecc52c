"""Payroll reports exposed as SQL table-valued functions."""

from pyspark.sql import DataFrame

from tillworks.plans.payroll.projects import top_project_workers
from tillworks.plans.payroll.salaries import PAYABLE, build_salary_sql
from tillworks.sources.views import register_view


def register_top_project_workers(logs: DataFrame, employees: DataFrame) -> DataFrame:
    """Offer ``SELECT * FROM top_project_workers('<project id>')``, and return the ranking of all projects.

    The id reaches the scan of the logs, so a call reads one project's rows only.
    """
    ranking = register_view(
        top_project_workers(logs, employees), "project_worker_ranking"
    )
    logs.sparkSession.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION top_project_workers(project STRING)
        RETURNS TABLE (place INT, employee STRING, work_hours BIGINT)
        RETURN SELECT place, employee, work_hours FROM project_worker_ranking WHERE project_id = project
    """)
    return ranking


def register_period_salary(logs: DataFrame, employees: DataFrame) -> None:
    """Register the table function ``period_salary(DATE '<first day>', DATE '<last day>')``."""
    register_view(logs.filter(PAYABLE), "payable_logs")
    register_view(employees.select("id", "rate"), "hourly_rates")
    logs.sparkSession.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION period_salary(first_day DATE, final_day DATE)
        RETURNS TABLE (id STRING, worked_hours BIGINT, salary DECIMAL(18,2))
        RETURN SELECT id, worked_hours, {build_salary_sql()}
        FROM hourly_rates JOIN (
            SELECT employee_id AS id, sum(work_hours) AS worked_hours
            FROM payable_logs
            WHERE work_date >= first_day AND work_date <= final_day
            GROUP BY employee_id
        ) USING (id)
    """)
