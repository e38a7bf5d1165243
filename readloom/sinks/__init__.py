"""Output writers. Existing data is never deleted: new results are written alongside it, then committed."""
