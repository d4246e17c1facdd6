"""Sources and sinks: raw tables, lookups, landed API pages, table writes."""
