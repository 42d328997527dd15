"""Column expressions shared by the operators: lowering, literal matching,
first-keyword selection, sentiment rules, time flooring and report lines."""
