"""Writers: headered CSV, per-batch folders, console and callback sinks."""

from eventide.sinks.writers import (
    TIMESTAMP_FORMAT,
    console_sink,
    csv_sink,
    foreach_batch_sink,
    write_batch_parquet,
)

__all__ = ["TIMESTAMP_FORMAT", "console_sink", "csv_sink", "foreach_batch_sink", "write_batch_parquet"]
