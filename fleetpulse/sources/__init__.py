"""Reading landed tables and raw feed records, and landing the feed."""
