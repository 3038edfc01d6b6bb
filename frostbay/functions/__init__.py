"""Column expressions for timestamp arithmetic, data cleaning and cold room physics."""
