"""Bar tables on plain Parquet: snapshots, upserts and the ingest job.

Without a transactional table format, a table here is a folder of committed
snapshots.  ``commit`` writes a new snapshot folder named by a zero-padded
version and a run id (never overwriting or deleting anything); Spark's
``_SUCCESS`` marker tells a committed snapshot from an interrupted one, and
``latest`` reads the highest committed version.

Tables that are kept up to date grow by what changed.  An upsert of current
bars commits only the versions that outrank the stored ones, and readers take
each bar's highest-ranked version; ``compact_current`` folds the snapshots into
one.  Tables derived per series get new rows for the series that changed, and
readers take each series from its last run.  Replayed batches change nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow import SERIES
from barflow.session import cut_lineage
from barflow.sources import feed

# Ends the name of a snapshot that holds a whole table of current bars.
COMPACTED = "-whole"


def _fs(spark: SparkSession, root: str):
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def snapshots(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Committed snapshots of a table as (version, path), oldest first."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if not name.startswith("version="):
            continue
        marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if fs.exists(marker):
            out.append((int(name.split("=", 1)[1].split("-", 1)[0]), status.getPath().toString()))
    return sorted(out)


def latest(spark: SparkSession, root: str) -> DataFrame | None:
    snaps = snapshots(spark, root)
    if not snaps:
        return None
    return spark.read.parquet(snaps[-1][1])


def commit_parted(df: DataFrame, root: str, *by: str) -> DataFrame:
    """Write ``df`` as a new snapshot with a folder for each value of ``by``; returns it as read back.

    A filter on these columns reads only their folders.  Reading by the schema of
    ``df`` keeps their types, also in an empty table.  Spark splits large values over
    several files and writes small ones from one task.
    """
    path = next_path(df.sparkSession, root)
    df.hint("rebalance", *by).write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def next_version(spark: SparkSession, root: str) -> int:
    snaps = snapshots(spark, root)
    return snaps[-1][0] + 1 if snaps else 0


def next_path(spark: SparkSession, root: str, version: int | None = None, mark: str = "") -> str:
    version = next_version(spark, root) if version is None else version
    return f"{root.rstrip('/')}/version={version:012d}-{uuid.uuid4().hex[:12]}{mark}"


def commit(df: DataFrame, root: str, version: int | None = None,
           cluster_by: tuple[str, ...] = (), mark: str = "") -> str:
    """Write ``df`` as a new snapshot of the table at ``root``; returns its path.

    ``cluster_by`` sorts the files, so that a filter on those columns skips row
    groups.  Every column stays in the files with its type, also in an empty table.
    ``mark`` ends the snapshot's name.
    """
    path = next_path(df.sparkSession, root, version, mark)
    if cluster_by:
        df = df.sortWithinPartitions(*cluster_by)
    df.write.mode("errorifexists").parquet(path)
    return path


def current_parts(spark: SparkSession, root: str) -> list[str]:
    """Snapshots that make up the current-bars table: the last compacted one and all since."""
    paths = [path for _, path in snapshots(spark, root)]
    whole = [i for i, path in enumerate(paths) if path.endswith(COMPACTED)]
    return paths[whole[-1]:] if whole else paths


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The current-bars table at ``root``, one row per bar; None before the first upsert."""
    parts = current_parts(spark, root)
    if not parts:
        return None
    stored = spark.read.parquet(*parts).select(*feed.CURRENT_COLS)
    return stored if len(parts) == 1 else feed.pick_current(stored).select(*feed.CURRENT_COLS)


def upsert_current(spark: SparkSession, records: DataFrame, root: str) -> str:
    """Merge valid ``records`` into the current-bars table at ``root``.

    The current version of a bar is its highest-ranked valid record, so the
    merge is associative and idempotent: batches may arrive in any order or
    twice and the table converges to the same rows.  Only bars that are new or
    outrank the stored version are written; stored files stay as they are.
    """
    new = feed.pick_current(feed.valid_records(records).select(*feed.CURRENT_COLS))
    parts = current_parts(spark, root)
    if parts:
        rank = F.struct("revision", "ingest_ts", "bar_id")
        old = spark.read.parquet(*parts).select(*[F.col(c).alias(f"_{c}") for c in feed.BAR_KEY],
                                                rank.alias("_stored"))
        same_bar = [F.col(c) == F.col(f"_{c}") for c in feed.BAR_KEY]
        new = (new.withColumn("_rank", rank)
               .join(old, [*same_bar, F.col("_stored") >= F.col("_rank")], "left_anti"))
    return commit(new.select(*feed.CURRENT_COLS), root, cluster_by=("timeframe", "ts"))


def compact_current(spark: SparkSession, root: str) -> str:
    """Fold the current-bars table into one snapshot, from which readers then start."""
    return commit(read_current(spark, root), root, cluster_by=("timeframe", "ts"), mark=COMPACTED)


def merge_feed(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """Upsert a batch of feed records and return the current-bars table."""
    upsert_current(spark, records, root)
    return read_current(spark, root)


def replace_series(rows: DataFrame, touched: DataFrame, root: str) -> None:
    """Replace the rows of the ``touched`` series by ``rows``; only these are written.

    The list of series is committed last and names the run, so rows of an
    interrupted run are never read.
    """
    run = F.lit(uuid.uuid4().hex)
    commit(rows.withColumn("_run", run), f"{root}/rows")
    version = next_version(rows.sparkSession, f"{root}/series")
    commit(touched.select(*SERIES, F.lit(version).alias("_version"), run.alias("_run")),
           f"{root}/series", version)


def read_series(spark: SparkSession, root: str) -> DataFrame | None:
    """Each series' rows from the last run that replaced them; None before the first."""
    runs = [path for _, path in snapshots(spark, f"{root}/series")]
    if not runs:
        return None
    last = (spark.read.parquet(*runs).groupBy(*SERIES)
            .agg(F.max_by("_run", "_version").alias("_run")))
    rows = spark.read.parquet(*[path for _, path in snapshots(spark, f"{root}/rows")])
    return rows.join(last, [*SERIES, "_run"], "left_semi").drop("_run")


def replace_from(rows: DataFrame, starts: DataFrame, root: str) -> None:
    """Replace each series of ``starts`` from its block ``_from`` on; earlier blocks stay as they are.

    ``rows`` carry their block as ``_tb``.  As in ``replace_series``, the starts are
    committed last and name the run.
    """
    run = F.lit(uuid.uuid4().hex)
    commit(rows.withColumn("_run", run), f"{root}/rows")
    version = next_version(rows.sparkSession, f"{root}/starts")
    commit(starts.select(*SERIES, "_from", F.lit(version).alias("_version"), run.alias("_run")),
           f"{root}/starts", version)


def read_blocks(spark: SparkSession, root: str) -> DataFrame | None:
    """Each block's rows from the last run that replaced it; None before the first."""
    paths = [path for _, path in snapshots(spark, f"{root}/starts")]
    if not paths:
        return None
    later = Window.partitionBy(*SERIES).orderBy("_version").rowsBetween(1, Window.unboundedFollowing)
    runs = spark.read.parquet(*paths).withColumn("_until", F.min("_from").over(later)).drop("_version", "_from")
    rows = spark.read.parquet(*[path for _, path in snapshots(spark, f"{root}/rows")])
    return (rows.join(runs, [*SERIES, "_run"])
            .filter(F.col("_until").isNull() | (F.col("_tb") < F.col("_until"))).drop("_run", "_until"))


def ingest_feed(spark: SparkSession, records: DataFrame, history_root: str,
                quarantine_root: str) -> DataFrame:
    """Split the feed into accepted history and quarantine, and write both.

    Every record lands in exactly one of the two: the reason column decides.
    The history keeps every revision, one row per delivery group, and is
    partitioned by timeframe.
    """
    marked = cut_lineage(feed.with_reason(feed.clean_prices(records)))
    history = feed.accepted_history(marked.filter(F.col("reason").isNull()).drop("reason"))
    quarantine = feed.quarantine_bad_bars(marked.filter(F.col("reason").isNotNull())
                                          .drop("reason"))
    commit(quarantine, quarantine_root)
    return commit_parted(history, history_root, "timeframe").select(
        "bar_id", "symbol", "timeframe", "ts", "open", "high", "low", "close", "volume",
        "trade_count", "revision", "source", "ingest_ts", "deliveries")

