"""Generic DataFrame transformations, parameterised by column name, with no game-specific logic."""
