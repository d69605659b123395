"""Column expressions using only Spark built-in functions; none of them runs Python on executors."""
