"""Registry of all queries in the library and, where available, the reference SQL for their expected results."""

import inspect
from importlib import import_module

PACKAGES = (
    "plans.cars",
    "plans.cafes",
    "plans.payroll",
    "plans.delivery",
    "plans.audit",
    "streaming",
)

QUERIES = {
    name: query
    for package in PACKAGES
    for name, query in vars(import_module(f"tillworks.{package}.queries")).items()
    if inspect.isfunction(query)
    and query.__module__ == f"tillworks.{package}.queries"
    and not name.startswith("_")
}

EXPECTED_SQL = {
    name.lower(): sql
    for package in PACKAGES
    for name, sql in vars(import_module(f"tillworks.{package}.expected_sql")).items()
    if name.lower() in QUERIES
}
