"""Column expressions. All use built-in Spark SQL functions and run inside the JVM."""
