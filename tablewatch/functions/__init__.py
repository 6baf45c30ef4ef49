"""Column-level building blocks: dates, names, numbers, labels and rules."""
