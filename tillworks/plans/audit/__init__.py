"""Key constraint audits for the input tables, to be run before the constraints are enforced."""
