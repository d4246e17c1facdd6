"""Jobs: the models of the star schema, ingest jobs and reports."""
