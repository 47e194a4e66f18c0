"""Column expressions for money, time and order events. All of them run inside the JVM."""
