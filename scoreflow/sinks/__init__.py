"""Writers: text lines, warehouse tables (append and upsert), per-batch update logs, topics."""
