"""Output sinks: Parquet tables whose writes can be safely retried after an interruption."""
