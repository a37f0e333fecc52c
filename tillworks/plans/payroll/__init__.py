"""Payroll: hourly rates with their audit history, validated time entries, project closures and salaries."""
