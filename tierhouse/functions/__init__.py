"""Column expressions for dates and times, three-valued logic, and parsing delimited fields."""
