"""Statistics and models fitted to the archived sensor readings."""
