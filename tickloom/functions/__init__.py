"""Column expressions for times, numbers and JSON. All of them run inside the JVM."""
