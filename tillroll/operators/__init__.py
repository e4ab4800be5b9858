"""Generic DataFrame operators, parameterised by keys and columns and independent of the retail schema."""
