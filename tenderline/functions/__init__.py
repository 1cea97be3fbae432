"""Column expressions for text, dates, working days, lookup codes and log rows."""
