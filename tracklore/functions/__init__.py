"""Column expressions. Apart from one Arrow UDF, all use built-in Spark functions and run in the JVM."""
