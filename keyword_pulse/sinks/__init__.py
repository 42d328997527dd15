"""Writers: idempotent report tables, per-keyword routes, partitioned post
tables, JSON-lines landing files and the console debug sink."""
