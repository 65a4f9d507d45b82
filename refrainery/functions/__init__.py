"""Column expressions and small Arrow helpers that run on executors."""
