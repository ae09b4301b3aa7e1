"""Merge-on-read upserts on plain Parquet, with a cost that scales with batch size rather than table history."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from bagframe.operators.joins import LookupTable
from bagframe.operators.ordering import top_k_per_group
from bagframe.settings import PART_IDS
from bagframe.sources import files
from bagframe.sources.tables import create_local_dataframe

# ID ranges wrap around after this many partitions, which bounds the folder count per version even for sparse IDs.
MAX_PARTITIONS = 4_096


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. ``parts`` maps each partition to its base folder followed by its deltas."""

    schema: str
    part_ids: int
    parts: dict[str, list[str]] = field(default_factory=dict)
    origin: str | None = None
    base_version: int = 0


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table with one row per key, range-partitioned by the ID column ``ranged_by`` if one is given.

    Each version writes only its changed rows to its own folder and becomes visible once that write completes. A
    partition with ``most_amendments`` deltas is compacted on its next write. Committed files are never modified or
    deleted, since readers may be using them; ``superseded`` lists the folders that are safe to delete.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str]
    ranged_by: str | None = None
    most_amendments: int = 8

    def latest_version(self) -> int | None:
        return files.latest_version(self.spark, self.folder)

    def start(self, origin: str, load_snapshot: Callable[[], DataFrame]) -> int:
        """Commit a full snapshot unless the table is already based on this ``origin``. Return the base version."""
        latest = self.latest_version()
        if latest is not None and (manifest := self._contents(latest)).origin == origin:
            return manifest.base_version
        version = 0 if latest is None else latest + 1
        snapshot = load_snapshot()
        self._commit(
            version,
            snapshot,
            replace(self._nothing_like(snapshot), origin=origin, base_version=version),
        )
        return version

    def upsert(
        self, updates: DataFrame, version: int | None = None, onto: int | None = None
    ) -> None:
        """Upsert rows by key on top of version ``onto``, which defaults to the previous version.

        ``version`` defaults to the one after the latest. Writing an existing version is a no-op, so a stream that
        passes its batch ID can replay a batch idempotently.
        """
        if version is None:
            version = 0 if (latest := self.latest_version()) is None else latest + 1
        parent_manifest = (
            self._contents(version - 1 if onto is None else onto)
            if version
            else self._nothing_like(updates)
        )
        self._commit(version, updates, parent_manifest)

    def read(self, through: int | None = None) -> DataFrame:
        """Read the table as of version ``through``, which defaults to the latest."""
        manifest = self._contents(through)
        return self._merged(manifest, manifest.parts)

    def read_matching(self, keys: DataFrame, through: int | None = None) -> DataFrame:
        """Read the rows matching ``keys``, which has some or all key columns. Other partitions are pruned."""
        manifest = self._contents(through)
        key_lookup = LookupTable.measure(keys.distinct(), keys.columns)
        partitions = {
            f"part={partition}"
            for (partition,) in key_lookup.table.select(self._part(manifest))
            .distinct()
            .collect()
        }

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return key_lookup.join(df, row_key=self.key[-1], how="left_semi").select(
                df.columns
            )

        return self._merged(
            manifest, partitions.intersection(manifest.parts), filter_by_keys
        )

    def superseded(self) -> list[str]:
        """List the version folders no longer referenced by the two latest versions or the base version."""
        latest = self.latest_version()
        retained_versions = {
            self._contents(latest).base_version,
            max(latest - 1, 0),
            latest,
        }
        path_lists = [
            paths
            for version in retained_versions
            for paths in self._contents(version).parts.values()
        ]
        referenced = {f"version={version}" for version in retained_versions} | {
            path.split("/")[0] for paths in path_lists for path in paths
        }
        return [
            f"{self.folder}/{name}"
            for name in files.list_subfolders(self.spark, self.folder)
            if name not in referenced
        ]

    def _nothing_like(self, df: DataFrame) -> Manifest:
        return Manifest(df.schema.toNullable().toDDL(), PART_IDS.get(self.spark))

    def _contents(self, version: int | None) -> Manifest:
        if (version := self.latest_version() if version is None else version) is None:
            raise FileNotFoundError(f"Nothing has been stored in {self.folder} yet")
        if not files.is_complete(
            self.spark, path := f"{self.folder}/version={version}"
        ):
            raise FileNotFoundError(f"{path} has not been written to its end")
        return Manifest(**files.read_json(self.spark, f"{path}/contents.json"))

    def _part(self, manifest: Manifest) -> Column:
        return (
            expr(f"pmod({self.ranged_by} div {manifest.part_ids}, {MAX_PARTITIONS})")
            if self.ranged_by
            else lit(0)
        )

    def _merged(
        self,
        manifest: Manifest,
        partitions: Iterable[str],
        row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        def scan(paths: list[str]) -> DataFrame:
            reader = self.spark.read.schema(f"{manifest.schema}, _version bigint")
            return row_filter(
                reader.parquet(*(f"{self.folder}/{path}" for path in paths))
            )

        if not (path_lists := [manifest.parts[partition] for partition in partitions]):
            return create_local_dataframe(self.spark, [], manifest.schema)
        snapshot = scan([paths[0] for paths in path_lists])
        if delta_paths := [path for paths in path_lists for path in paths[1:]]:
            latest_updates = top_k_per_group(
                scan(delta_paths), self.key, [desc("_version")], 1
            ).select(snapshot.columns)
            snapshot = latest_updates.unionByName(
                snapshot.join(
                    latest_updates.select(*self.key), list(self.key), "left_anti"
                )
            )
        return snapshot.drop("_version")

    def _commit(
        self, version: int, updates: DataFrame, parent_manifest: Manifest
    ) -> None:
        def write_partitions(df: DataFrame, name: str) -> dict[str, str]:
            path = f"version={version}/{name}"
            output_df = df.withColumns(
                {
                    "_version": lit(version).cast("long"),
                    "part": self._part(parent_manifest),
                }
            )
            output_df.hint("rebalance", "part").write.parquet(
                f"{self.folder}/{path}", "overwrite", partitionBy="part"
            )
            return {
                partition: f"{path}/{partition}"
                for partition in files.list_subfolders(
                    self.spark, f"{self.folder}/{path}"
                )
            }

        def write_version() -> None:
            updated_partitions = {
                partition: [*parent_manifest.parts.get(partition, []), path]
                for partition, path in write_partitions(updates, "changes").items()
            }
            manifest = replace(
                parent_manifest, parts=parent_manifest.parts | updated_partitions
            )
            if to_compact := [
                partition
                for partition, paths in updated_partitions.items()
                if len(paths) > self.most_amendments + 1
            ]:
                compacted_paths = write_partitions(
                    self._merged(manifest, to_compact), "compacted"
                )
                manifest.parts.update(
                    {partition: [path] for partition, path in compacted_paths.items()}
                )
            files.write_json(
                self.spark,
                f"{self.folder}/version={version}/contents.json",
                asdict(manifest),
            )

        files.run_stage_once(
            self.spark, f"{self.folder}/version={version}", write_version
        )
