"""Topic messages: lenient parsing, continuous ingestion and streaming reports."""
