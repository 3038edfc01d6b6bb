"""Read inputs with explicit schemas, parse raw data and write tables."""
