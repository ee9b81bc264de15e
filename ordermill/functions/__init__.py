"""Column expressions: JSON typing, event rules, money, dates, ids and log templates."""
