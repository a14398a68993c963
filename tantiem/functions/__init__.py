"""Column expressions for labels, codes, dates and money. All run inside the JVM."""
