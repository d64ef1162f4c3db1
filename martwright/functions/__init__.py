"""Column expressions for text, money, times and CSV records. All are built-in and stay in the JVM."""
