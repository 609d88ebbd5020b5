"""Column expressions. All use only built-in Spark functions and return the same result regardless of
session time zone or ANSI mode."""
