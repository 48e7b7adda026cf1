"""DataFrame operators with no loan-specific logic: joins, load rules, tests and profiles."""
