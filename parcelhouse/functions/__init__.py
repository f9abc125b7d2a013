"""Column expressions for timestamps, calendar periods, strings and JSON. All run natively in the JVM."""
