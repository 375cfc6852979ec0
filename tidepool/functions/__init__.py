"""Column expressions shared by the operators: JSON checks and time parts."""
