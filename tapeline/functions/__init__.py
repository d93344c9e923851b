"""Column expressions shared by the operators: time, prices and strict JSON."""
