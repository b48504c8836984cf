"""Text corpus preparation: filtering, deduplication, scanning, scoring and packing of documents."""
