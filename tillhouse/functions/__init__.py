"""Column expressions for time, money, text and JSON. All of them run inside the JVM."""
