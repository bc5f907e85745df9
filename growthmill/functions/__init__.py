"""Column expressions for text, dates and numbers. All of them run inside the JVM."""
