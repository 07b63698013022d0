"""Column expressions. All use Spark built-ins, so they run within Spark's generated code."""
