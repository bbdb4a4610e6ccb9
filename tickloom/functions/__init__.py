"""Column expressions for rates, timestamps and JSON payloads. All of them run in the JVM."""
