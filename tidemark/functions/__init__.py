"""Column expressions shared by the operators: keys, status order, time and money."""
