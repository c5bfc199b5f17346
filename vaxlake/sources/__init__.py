"""Source tables, lake layout and sinks."""
