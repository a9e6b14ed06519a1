"""Jobs composed from the operators: staging, warehouse, pages, lookups, reports."""
