"""Column expressions. All run inside the JVM except vendor name normalization."""
