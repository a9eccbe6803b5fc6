"""Versioned Parquet tables with atomic overwrite, append and upsert."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weekcast.sources.files import HadoopDirectory
from weekcast.sources.sizing import spread, estimate_partitions_from_files
from weekcast.sources.versions import (
    CommitLog,
    generate_data_dir_name,
    extract_file_version,
)
from weekcast.sources.workspace import cached, prepare_lookup_table

MAX_FOLDERS_PER_PARTITION = 8

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"
_VERSION_COLUMN = "written_in_version"


def partition_by_month(date_column: str) -> Column:
    """Return an expression that partitions a table by the month of a date column."""
    return F.trunc(date_column, "month")


def get_month_partitions(days: Iterable[date]) -> set[str]:
    """Return the :func:`partition_by_month` partition values for the given dates."""
    return {day.replace(day=1).isoformat() for day in days}


@dataclass(frozen=True)
class _TableSnapshot:
    """Metadata for a table version. With ``keys``, a partition's later directories hold increments or upserts."""

    number: int = 0
    schema: dict | None = None
    last_batch: int = -1
    folders: dict[str, list[str]] = field(default_factory=dict)
    keys: Sequence[str] = ()
    adds_up: bool = False

    def resolve(self, rows: DataFrame) -> DataFrame:
        """Merge versioned rows into one row per key, by summing increments or taking the latest version."""
        columns = rows.drop(_VERSION_COLUMN).columns
        value_cols = [name for name in columns if name not in self.keys]
        if self.adds_up:
            rows = rows.groupBy(*self.keys).agg(
                *(F.sum(name).alias(name) for name in value_cols)
            )
            rows = rows.filter(" OR ".join(f"{name} != 0" for name in value_cols))
        elif self.keys:
            rows = rows.groupBy(*self.keys).agg(
                *(F.max_by(name, _VERSION_COLUMN).alias(name) for name in value_cols)
            )
        return rows.select(columns)

    def without_deleted(self, rows: DataFrame) -> DataFrame:
        """Filter out tombstones. Compaction retains them because an older directory may still contain the key."""
        value_cols = [name for name in rows.columns if name not in self.keys]
        return (
            rows.dropna(how="all", subset=value_cols)
            if self.keys and value_cols
            else rows
        )


class StoredTable:
    """A versioned table, optionally partitioned by ``partition``, a non-null date or integer expression.

    ``append``, ``add`` and ``upsert`` write only the incoming rows. Once a partition has too many directories, the
    newest ones of similar size are compacted into the next write. Pass a batch ID as ``batch`` to make retries
    idempotent: batches that are already committed are skipped. Readers need only the location.
    For large writes, pass ``n_tasks`` to distribute the partitions evenly across that many tasks.
    """

    def __init__(
        self, spark: SparkSession, location: str, partition: Column | None = None
    ):
        self._spark = spark
        self._versions = CommitLog(spark, location)
        self._partition = partition

    @property
    def version(self) -> int:
        """The current version, equal to the number of committed writes."""
        return self._versions.latest()

    @property
    def last_batch(self) -> int:
        """The highest committed batch ID, or -1 if there is none."""
        return self._state().last_batch

    @property
    def partitions(self) -> list[str]:
        """The partition values, as sorted strings."""
        return sorted(self._state().folders)

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return self.version > 0

    def read(
        self, partitions: Iterable[str] | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot of all or selected partitions. Later writes do not affect the result.

        ``only`` contains a subset of the key columns and filters the rows with a semi join before any shuffle.
        """
        state = _TableSnapshot(**self._versions.note(self.version))
        dir_lists = [
            state.folders.get(key, [])
            for key in (state.folders if partitions is None else set(partitions))
        ]
        dirs_to_merge = {
            name
            for names in dir_lists
            if state.keys and len(names) > 1
            for name in names
        }
        resolved_df = self._scan(
            state, {name for names in dir_lists for name in names} - dirs_to_merge, only
        ).drop(_VERSION_COLUMN)
        if not dirs_to_merge:
            return state.without_deleted(resolved_df)
        versioned_df = self._scan(state, dirs_to_merge, only)
        if only is None:
            versioned_df = spread(
                versioned_df, estimate_partitions_from_files(versioned_df), *state.keys
            )
        return state.without_deleted(resolved_df.union(state.resolve(versioned_df)))

    def read_alongside(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` belong to."""
        return self.read(self._partitions_of(rows))

    def read_matching(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read the stored rows that match ``rows`` on ``keys``, scanning only the relevant partitions."""
        return self.read(
            self._partitions_of(rows), only=prepare_lookup_table(rows.select(*keys))
        )

    def new_among(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the subset of ``rows`` whose keys are not in the table."""
        return (
            rows.join(self.read_matching(rows, keys), list(keys), "left_anti")
            if self.exists()
            else rows
        )

    def replace(
        self, rows: DataFrame, batch: int | None = None, n_tasks: int | None = None
    ) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(replace(self._state(), folders={}), rows, batch, n_tasks)

    def append(
        self, rows: DataFrame, batch: int | None = None, n_tasks: int | None = None
    ) -> None:
        """Append ``rows`` to the table."""
        self._commit(self._state(), rows, batch, n_tasks)

    def add(
        self, increments_df: DataFrame, keys: Sequence[str], batch: int | None = None
    ) -> None:
        """Add one row of increments per key to the stored totals. Rows whose totals are all 0 are dropped."""
        self._commit(
            replace(self._state(), keys=keys, adds_up=True), increments_df, batch
        )

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], batch: int | None = None
    ) -> None:
        """Insert or replace rows by key, given one row per key. Do not mix with ``add`` on the same table.

        A row whose non-key columns are all null is a tombstone and deletes its key.
        """
        self._commit(
            replace(self._state(), keys=keys, adds_up=False), changes_df, batch
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: int | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``changes_df`` as ``merge_fn(stored_df, changes_df)``.

        ``changes_df`` must have the table's columns. If the table does not exist, it is created from ``changes_df``.
        """
        state = self._state()
        if state.number == 0 or _is_batch_committed(state, batch):
            self._commit(state, changes_df, batch)
            return
        with cached(changes_df):
            affected = self._partitions_of(changes_df)
            unaffected_dirs = {
                key: names
                for key, names in state.folders.items()
                if key not in affected
            }
            self._commit(
                replace(state, folders=unaffected_dirs),
                merge_fn(self.read(affected), changes_df),
                batch,
            )

    def publish(self, name: str) -> None:
        """Atomically create or replace a catalog view over the current files, so plain Spark can read the table."""
        state = _TableSnapshot(**self._versions.note(self.version))
        if state.keys:
            raise ValueError(
                "a table that is changed by key has to be copied with store before it can be published"
            )
        fields = StructType.fromJson(state.schema).fields
        null_cols = ", ".join(
            f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
            for column in fields
        )
        paths = [
            self._versions.folder.url(dir_name)
            for names in state.folders.values()
            for dir_name in names
        ]
        selects = [
            f"SELECT * FROM parquet.`{path.replace('`', '``')}`" for path in paths
        ]
        query = " UNION ALL ".join(selects) or f"SELECT {null_cols} LIMIT 0"
        self._spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")

    def superseded_folders(self) -> list[str]:
        """List directories not in the current version. A retention job can delete them once they have no readers."""
        in_use = {
            name.split("/")[0]
            for names in self._state().folders.values()
            for name in names
        }
        return [
            self._versions.folder.path(name)
            for name in self._versions.data_folders()
            if name not in in_use
        ]

    def _state(self) -> _TableSnapshot:
        version = self.version
        return (
            _TableSnapshot(**self._versions.note(version))
            if version
            else _TableSnapshot()
        )

    def _scan(
        self, state: _TableSnapshot, dirs: Iterable[str], only: DataFrame | None = None
    ) -> DataFrame:
        paths = map(self._versions.folder.path, sorted(dirs))
        df = self._spark.read.schema(StructType.fromJson(state.schema)).parquet(*paths)
        df = df.withColumn(_VERSION_COLUMN, extract_file_version())
        return (
            df
            if only is None
            else df.join(only, only.columns, "left_semi").select(df.columns)
        )

    def _partitions_of(self, rows: DataFrame) -> set[str]:
        if self._partition is None:
            return {_DEFAULT_PARTITION}
        return {
            str(row[0]) for row in rows.select(self._partition).distinct().collect()
        }

    def _commit(
        self,
        state: _TableSnapshot,
        rows: DataFrame,
        batch: int | None,
        n_tasks: int | None = None,
    ) -> None:
        """Write ``rows`` and commit them, together with the data in ``state``, as the next version."""
        if _is_batch_committed(state, batch):
            return
        version = state.number + 1
        schema = rows.schema.jsonValue()
        if to_compact := {
            name for names in state.folders.values() for name in self._to_fold(names)
        }:
            rows = state.resolve(
                rows.withColumn(_VERSION_COLUMN, F.lit(version)).unionByName(
                    self._scan(state, to_compact)
                )
            )
            rows = rows.hint("rebalance")
        dirs = {
            key: retained
            for key, names in state.folders.items()
            if (retained := [n for n in names if n not in to_compact])
        }
        for key, name in self._write(
            rows, generate_data_dir_name(version), n_tasks
        ).items():
            dirs[key] = [*dirs.get(key, []), name]
        last_batch = state.last_batch if batch is None else batch
        self._versions.commit(
            version,
            asdict(
                _TableSnapshot(
                    version, schema, last_batch, dirs, state.keys, state.adds_up
                )
            ),
        )

    def _to_fold(self, names: list[str]) -> list[str]:
        """Select a full partition's newest directories for size-tiered compaction, which rarely rewrites large ones."""
        if len(names) < MAX_FOLDERS_PER_PARTITION:
            return []
        sizes = [self._versions.folder.size(name) for name in names]
        start = len(names) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return names[start:]

    def _write(self, rows: DataFrame, name: str, n_tasks: int | None) -> dict[str, str]:
        """Write ``rows`` to a new directory and return a mapping of partition value to subdirectory."""
        path = self._versions.folder.path(name)
        if self._partition is None:
            rows.write.parquet(path)
            return {_DEFAULT_PARTITION: name}
        partitioned_df = rows.withColumn(_PARTITION_COLUMN, self._partition)
        # Both branches write few files for a small partition and split a large one across many tasks.
        if n_tasks:
            partitioned_df = partitioned_df.repartitionByRange(
                n_tasks, _PARTITION_COLUMN, F.hash(*rows.columns)
            )
        else:
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(path)
        subdirs = [
            entry
            for entry in HadoopDirectory(self._spark, path).names()
            if entry.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {
            entry.removeprefix(f"{_PARTITION_COLUMN}="): f"{name}/{entry}"
            for entry in subdirs
        }


def read_stored_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the current snapshot of the stored table at ``location``."""
    return StoredTable(spark, location).read()


def overwrite_stored_table(
    rows: DataFrame, location: str, view_name: str | None = None
) -> DataFrame:
    """Create or overwrite the table at ``location`` with ``rows`` and return the stored result.

    If ``view_name`` is given, also publish a catalog view that can be read with ``spark.table(view_name)``.
    """
    table = StoredTable(rows.sparkSession, location)
    table.replace(rows)
    if view_name:
        table.publish(view_name)
    return table.read()


def _is_batch_committed(state: _TableSnapshot, batch: int | None) -> bool:
    return state.number > 0 and batch is not None and batch <= state.last_batch
