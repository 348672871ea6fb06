"""Column expressions. All run natively in the JVM and return null on invalid input instead of raising."""
