"""Writers: JSON lines, JSON arrays, delimited text, appendable tables, manifests and media files."""
