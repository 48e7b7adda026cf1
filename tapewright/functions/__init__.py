"""Column expression helpers for string casts, JSON parsing, identifiers and UTC dates."""
