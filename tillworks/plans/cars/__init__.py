"""Car shop pipeline: transform a flat sales export into dimension tables, a fact table and price reports."""
