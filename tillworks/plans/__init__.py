"""Domain-specific transforms and jobs, with one package per business domain."""
