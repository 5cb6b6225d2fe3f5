"""Column expressions shared by the operators: number and time rules, distances, calendar."""
