"""DataFrame -> DataFrame operators: parsing, keyed tables, lookups, reports, analytics, estimates."""
