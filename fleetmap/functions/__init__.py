"""Column expressions: line pattern, orientation rules, vertex keys, labels,
display attributes, dates and address checks."""
