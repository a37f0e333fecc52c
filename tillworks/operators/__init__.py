"""Domain-agnostic DataFrame operators: keys, constraints, updates, ranking and spatial joins."""
