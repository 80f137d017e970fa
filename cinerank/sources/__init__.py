"""Input tables: readers, validation, clean tables and the quarantine."""
