"""Food delivery pipelines: user, order and event log migrations, payments, and food preference reports."""
