"""Column expressions shared by the operators (dates, labels, rounding, alerts)."""
