"""Column expressions and date helpers. All expressions use Spark built-ins, so they run entirely in the JVM."""
