"""Jobs: operators composed over a folder of tables, with their writes."""
