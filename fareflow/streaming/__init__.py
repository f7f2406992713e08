"""Trip files arriving as a stream: ingest and continuously updated demand counts."""
