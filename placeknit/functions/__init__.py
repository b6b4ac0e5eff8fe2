"""Column expressions, plus the array routines that implement those Spark has no built-in for."""
