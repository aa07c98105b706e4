"""Column expressions for money, dates, account numbers and CSV fields. All run inside the JVM."""
