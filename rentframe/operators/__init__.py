"""Schema-agnostic DataFrame operators, parameterised by column names and thresholds."""
