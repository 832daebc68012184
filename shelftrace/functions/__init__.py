"""Column expressions for the numbers, dates and text in warehouse exports."""
