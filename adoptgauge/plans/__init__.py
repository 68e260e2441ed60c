"""Jobs that read and write a store: the daily pipeline, its stages, and table maintenance."""
