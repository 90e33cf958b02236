"""Track which source rows a bulk load read, so a stream can ingest exactly the remaining rows.

The load metadata is written first and its name is committed together with the rows, so a layer is
always consistent with its metadata. Files in a directory feed are identified by path, as in Spark's
file stream source. A single-file feed is identified by its content fingerprint.
"""

import hashlib
import json
import re
import uuid
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.sources.feeds import Sources, received_before
from skytally.sources.files import Location
from skytally.sources.tables import Load, Table
from skytally.warehouse.layout import Warehouse

_WRITER = "bulk-"
# Spark formats URI schemes inconsistently, so strip the scheme before hashing a path.
_SCHEME = "^[^/]*/+"

# SQL expression that identifies a row's source file.
FILE_IDENTITY = f"sha2(regexp_replace(_metadata.file_path, '{_SCHEME}', ''), 256)"


def begin_bulk_load(
    warehouse: Warehouse, sources: Sources, feed: str, cutoff: date | None = None
) -> tuple[DataFrame, Load]:
    """Write the bulk load metadata and return the feed's rows with the `Load` that identifies them.

    If `cutoff` is set, only rows received before that date are returned.
    """
    df = sources.read(feed)
    source = Location(sources.spark, sources.path(feed))
    if source.is_file():
        file_ids = [sources.fingerprint(feed)]
    else:
        paths = (re.sub(_SCHEME, "", path) for path in df.inputFiles())
        file_ids = [hashlib.sha256(path.encode()).hexdigest() for path in paths]
    load = Load(_WRITER + uuid.uuid4().hex)
    _load_metadata_location(warehouse, load).write_text(
        json.dumps({"before": cutoff, "files": file_ids}, default=str)
    )
    return df.where(received_before(cutoff)) if cutoff else df, load


def bulk_load_of(layer: Table) -> Load | None:
    """Return the bulk load that last rebuilt the layer, if any."""
    return next(
        (load for load in layer.loads() if load.writer.startswith(_WRITER)), None
    )


def not_in_bulk_load(warehouse: Warehouse, load: Load, file_id_sql: str) -> Column:
    """Return a predicate matching the source rows that a bulk load did not ingest.

    `file_id_sql` is a SQL expression that identifies each row's source file.
    """
    metadata = json.loads(_load_metadata_location(warehouse, load).read_text())
    file_ids = "', '".join(metadata["files"])
    is_loaded = F.expr(f"{file_id_sql} IN ('{file_ids}')")
    if metadata["before"]:
        is_loaded &= received_before(date.fromisoformat(metadata["before"]))
    return ~is_loaded


def _load_metadata_location(warehouse: Warehouse, load: Load) -> Location:
    return warehouse.location / "bulk_loads" / f"{load.writer}.json"
