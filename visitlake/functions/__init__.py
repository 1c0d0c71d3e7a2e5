"""Column expressions: parsing rules, visit measures, note rules and exact rounding."""
