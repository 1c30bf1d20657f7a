"""Column expressions: parsing, cleaning, lookups and score arithmetic, all evaluated inside the JVM."""
