"""Column expressions for dates, numbers, text, parsing and conditions. All run natively in the JVM."""
