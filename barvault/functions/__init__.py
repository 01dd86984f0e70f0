"""Column expressions shared by the operators: dates, instants, codes, URLs, JSON."""
