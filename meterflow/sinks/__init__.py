"""Writers for lake partitions, profile tables, exports and stream outputs.

Batch writers replace whole partitions so that every job can be re-run or
retried and still leave the same table.  Stream writers run inside
``foreachBatch`` and key their output on the micro-batch id, so a batch
replayed after a failure overwrites its own earlier output instead of
adding to it.
"""

from meterflow.sinks.files import (
    export_profile,
    file_system,
    make_folder,
    overwrite_partition,
    partition_path,
    private_folder,
    write_profile_month,
    write_profiles,
)
from meterflow.sinks.versions import VersionedTable

__all__ = [
    "VersionedTable",
    "export_profile",
    "file_system",
    "make_folder",
    "overwrite_partition",
    "partition_path",
    "private_folder",
    "write_profile_month",
    "write_profiles",
]
