"""Column expressions shared by the operators: JSON, dates, numbers and text."""
