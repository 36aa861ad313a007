"""Store tables shared across jobs. Job-specific tables are defined alongside their job."""

from pyspark.sql import SparkSession

from haunts.sources.files import HadoopFileSystem
from haunts.sources.parts import Table
from haunts.sources.scratch import create_scratch_dir
from haunts.sources.store import Attach, Store
from haunts.sources.tables import SCHEMAS, table_path

# The users who have visited each venue, clustered by venue.
CHECKINS = Table(
    "checkins",
    SCHEMAS["checkins"],
    key=("venueid", "userid"),
    order=("venueid", "userid"),
)

# The current count for each user pair, stored in both directions.
USER_FRIEND = Table(
    "user_friend",
    SCHEMAS["user_friend"],
    key=("userid", "friendid"),
    order=("userid", "friendid"),
)

# The ranked table: active (flag true) and superseded (flag false) pair counts, in descending order per user.
USER_COUNT = Table(
    "user_count",
    SCHEMAS["user_count"],
    key=("userid", "common_count", "friendid"),
    order=("userid", "common_count", "friendid"),
    descending=("common_count",),
)

# The next offset to consume for each consumer group and topic partition.
OFFSETS = Table(
    "consumer_offsets",
    SCHEMAS["consumer_offsets"],
    key=("group_name", "topic", "partition_no"),
)

# Rejected messages with their raw payload, the job name and the rejection reason.
QUARANTINED_MESSAGES = Table(
    "quarantined_messages",
    "job string, topic string, partition_no bigint, offset_no bigint, reason string, msg_value string",
)

# History lines missing a user or venue ID. The key prevents duplicates when a file is reloaded.
QUARANTINED_LINES = Table(
    "quarantined_lines",
    "file_name string, line_text string, copies bigint",
    key=("file_name", "line_text"),
)


def attach_tables(store: Store, data_dir: str, *tables: Table) -> None:
    """Initialize store tables from ``data_dir``. The source files are read in place and never modified."""
    qualified_dir = HadoopFileSystem(store.spark, str(data_dir)).absolute(str(data_dir))
    store.snapshot().commit(
        *[Attach(table, [table_path(qualified_dir, table.name)]) for table in tables]
    )


def create_scratch_store(
    spark: SparkSession, data_dir: str | None = None, *tables: Table
) -> Store:
    """Create a store in the scratch directory, optionally initialized with the given tables from ``data_dir``."""
    store = Store(spark, create_scratch_dir(spark, "store"))
    if tables:
        attach_tables(store, data_dir, *tables)
    return store
