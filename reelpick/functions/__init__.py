"""Column expressions that use only built-in Spark functions and don't depend on session configuration."""
