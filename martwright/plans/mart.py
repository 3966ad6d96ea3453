"""The crime mart: loads from sources to star schema, and refreshes from the change feed.

Each load is one run. A run writes every layer as a new snapshot in a
:class:`~martwright.sources.storage.TableStore` and publishes them together by
writing a run manifest last. Readers take the tables of a committed run, so a
run stopped half way is never seen and a restarted run starts again from the
last committed state. Because every step merges into its current table, a
rerun of the same input writes the same rows and adds no dimension or fact
members.

A run publishes staging, the conformed table and the members of the star schema. Every
other table follows from these and is written, once, when it is first read or when the
run is completed, so a report moves no rows it does not need. A refresh stages, validates
and repairs only the crimes its feed names and stores them beside the staging and conformed
tables of the full load.
"""

from __future__ import annotations

import hashlib
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.constraints import key_orphans, primary_key_violations, union_all
from martwright.operators.merge import ACTION_MATCHED
from martwright.operators.quality import BAD, GOOD, UNCLASSIFIED
from martwright.plans import cleaning, staging, star
from martwright.session import work_root
from martwright.sources.storage import HadoopFiles, TableStore, amended, empty_table
from martwright.sources.tables import FEED_TABLE, SOURCE_SCHEMAS, Sources

RUNS = "runs"
CLASSIFIED = "classified"
FEED_SEEN = "feed_seen"
CHANGES = "staging_changes"
MERGE_FACT = "fact_crime_merge"
FEED_VERSION_KEY = ["reported_crime_id", "batch_no", "extracted_at"]

# Tables of a run that are written when they are first read, in an order in which all can be written.
ON_READ = [CLASSIFIED, UNCLASSIFIED, "repaired", *star.CRIME_TRANSFORMS, "dim_crime_type_per_crime", "fact_crime"]

# Dimension each fact key points to, with the dimension's key column.
FACT_KEY_DIMENSIONS = {
    "fk1_region_key": ("dim_location", "region_key"),
    "fk2_time_key": ("dim_time", "time_key"),
    "fk3_crime_type_key": ("dim_crime_type", "crime_type_key"),
    "fk4_police_station_key": ("dim_police_station", "police_station_key"),
    "fk5_crime_status_key": ("dim_crime_status", "crime_status_key"),
}

# Jobs in several threads that need one table wait for one write of it.
_WRITING = threading.RLock()


class KeyAuditError(RuntimeError):
    """A dimension key is NULL or repeated, or the fact references a missing member;
    the run is not published."""


@dataclass
class MartSnapshot:
    """The tables of one committed run."""

    store: TableStore
    folders: dict[str, str | dict]
    run: int
    kind: str
    base: int  # the run of the full load that refreshes start from
    seed: str = cleaning.DEFAULT_SEED

    def complete(self) -> MartSnapshot:
        """Write the tables of the run that nobody has read yet."""
        for name in ON_READ:
            self.table(name)
        return self

    def table(self, name: str) -> DataFrame:
        if name in ON_READ:
            return self._written_on_read(name)
        df = self.store.open(self.folders[name])
        if name == "conformed":
            df = df.drop(star.MERGE_ACTION, star.ORIGIN)
        if name == "staging" and CHANGES in self.folders:
            df = staging.upsert_staging(df, self.store.open(self.folders[CHANGES]))
        return df

    def _written_on_read(self, name: str) -> DataFrame:
        store = outside_store(self.store) if name == UNCLASSIFIED else self.store
        by_class = [cleaning.QUALITY_CLASS] if name == CLASSIFIED else None
        with _WRITING:
            if self.run in store.versions(name):
                return store.read(name, self.run)
            return store.write_version(name, self._derived(name), self.run, by_class)

    def _derived(self, name: str) -> DataFrame:
        """The rows of a table that follows from the published ones; keys are audited before it is written."""
        if name in (CLASSIFIED, UNCLASSIFIED):
            split = cleaning.split_good_bad(self.store.open(self.folders.get(CHANGES, self.folders["staging"])))
            left_out = F.col(cleaning.QUALITY_CLASS) == UNCLASSIFIED
            return split.filter(left_out if name == UNCLASSIFIED else ~left_out)
        if name == "repaired":
            return cleaning.repair_bad_rows(self.quality_class(BAD), self.seed)
        conformed = self.table("conformed")
        if name in star.CRIME_TRANSFORMS:
            return star.CRIME_TRANSFORMS[name](conformed)
        if name == "fact_crime":
            dims = self.dims()
            fact = star.fact_crime(star.resolve_keys(conformed, dims))
            orphans = fact_orphans(fact, dims).limit(5).collect()
            if orphans:
                raise KeyAuditError(f"fact keys without a dimension member: {orphans}")
            return fact
        before = snapshot(self.store, self.run - 1) if self.run > 1 else None
        members = before.table(name) if before else empty_table(self.store.spark, star.DIMENSION_SCHEMAS[name])
        dim = star.load_dimension(name, members, star.CRIME_TRANSFORMS[star.DIMENSIONS[name][2]](conformed))
        check_dimension_keys({name: dim})
        return dim

    def quality_class(self, cls: str) -> DataFrame:
        """Good or bad (quarantine) rows among those the run staged: all, or a refresh's changed ones."""
        return self.table(CLASSIFIED).filter(F.col(cleaning.QUALITY_CLASS) == cls)

    def classified(self) -> DataFrame:
        """All rows that the run staged with their class, unclassified ones from outside the mart included."""
        return self.table(CLASSIFIED).unionByName(self.table(UNCLASSIFIED))

    def conform_actions(self) -> DataFrame:
        return self.store.open(self.folders["conformed"]).select(*star.CONFORM_KEY, star.MERGE_ACTION)

    def dims(self) -> dict[str, DataFrame]:
        """The dimensions of the fact."""
        return {name: self.table(name) for name, _ in FACT_KEY_DIMENSIONS.values()}

    def fact(self) -> DataFrame:
        return self.table("fact_crime")

    def view(self) -> DataFrame:
        return star.reporting_view(self.fact(), self.dims())

    def publish_view(self, name: str = "reporting_view") -> DataFrame:
        """Register the reporting view under ``name`` for SQL users."""
        v = self.view()
        v.createOrReplaceTempView(name)
        return v


def snapshot(store: TableStore, run: int | None = None) -> MartSnapshot | None:
    """A committed run of the mart in ``store``, the latest by default."""
    doc = store.read_manifest(RUNS, run)
    if doc is None:
        return None
    return MartSnapshot(store, doc["tables"], doc["run"], doc["kind"], doc.get("base", 1),
                        doc.get("seed", cleaning.DEFAULT_SEED))


def outside_store(store: TableStore) -> TableStore:
    """The folder beside a mart for staging rows that must not enter it."""
    return TableStore(store.spark, f"{store.root}-left-out")


class CrimeMart:
    """A crime mart kept in a table store under ``root``."""

    def __init__(self, spark: SparkSession, root: str, seed: str = cleaning.DEFAULT_SEED):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.seed = seed
        self.lock = threading.RLock()

    # ------------------------------------------------------------ state
    def committed(self, run: int | None = None) -> MartSnapshot | None:
        return snapshot(self.store, run)

    def _current(self, snap: MartSnapshot | None, name: str, schema) -> DataFrame:
        if snap is None or name not in snap.folders:
            return empty_table(self.spark, schema)
        return self.store.open(snap.folders[name]) if name == "conformed" else snap.table(name)

    # ------------------------------------------------------------ loads
    def load_base(self, src: Sources) -> MartSnapshot:
        """Full load of both source systems (no change feed)."""
        return self._load(src, kind="base")

    def apply_feed(self, src: Sources) -> MartSnapshot:
        """Refresh from the change feed: upsert the latest version of each PRCS crime into
        staging, then re-clean, merge into the conformed table and refresh the star schema.

        Every feed row ever applied is kept (``feed_seen``, repeats removed), and each
        refresh applies the latest version of each crime over all of them to the tables
        of the full load. So a late, older version never replaces a newer one, applying
        the same batch twice changes nothing, and the result does not depend on how the
        feed was split into runs. A mart without a full load gets one first.
        """
        return self._load(src, kind="refresh")

    def merge_fact(self, snap: MartSnapshot) -> DataFrame:
        """Alternative fact load: upsert the committed run's crimes on the five keys
        into ``fact_crime_merge``, so a rerun replaces measures and never adds to them."""
        with self.lock:
            current = self.store.read(MERGE_FACT, schema=star.FACT_SCHEMA)
            keyed = star.resolve_keys(snap.table("conformed"), snap.dims())
            return self.store.write(MERGE_FACT, star.fact_crime_merge(current, keyed))

    def _load(self, src: Sources, kind: str) -> MartSnapshot:
        prev = self.committed()
        if kind == "refresh" and prev is None:
            prev = self.load_base(src)
        start = self.committed(prev.base) if kind == "refresh" else prev
        written: dict[str, str | dict] = {}

        def write(name: str, df: DataFrame) -> DataFrame:
            written[name] = self.store.save(name, df)
            return self.store.open(written[name], df.schema)

        if kind == "refresh":
            seen = self._current(prev, FEED_SEEN, SOURCE_SCHEMAS[FEED_TABLE])
            feed = write(FEED_SEEN, seen.unionByName(src.raw(FEED_TABLE)).dropDuplicates(FEED_VERSION_KEY))
            written["staging"] = start.folders["staging"]
            staged = write(CHANGES, staging.stage_feed_rows(src, feed))
        else:
            if prev is not None and FEED_SEEN in prev.folders:
                written[FEED_SEEN] = prev.folders[FEED_SEEN]
            staged = write("staging", staging.upsert_staging(
                self._current(prev, "staging", star.STAGING_SCHEMA), staging.stage_sources(src)))
        split, of_class = cleaning.split_good_bad(staged), F.col(cleaning.QUALITY_CLASS)
        formatted = cleaning.format_names(
            split.filter(of_class == GOOD), cleaning.repair_bad_rows(split.filter(of_class == BAD), self.seed))
        left_out = split.filter(of_class == UNCLASSIFIED)
        current = self._current(start, "conformed", star.CONFORMED_SCHEMA)
        # The members of crimes that a refresh does not name are in the tables of the run before.
        fresh = write("conformed", star.changed_crimes(current, formatted, left_out) if kind == "refresh"
                      else star.conform(current, formatted)).drop(star.MERGE_ACTION, star.ORIGIN)
        if kind == "refresh":
            written["conformed"] = amended(start.folders["conformed"], written["conformed"], star.CONFORM_KEY,
                                           **{star.MERGE_ACTION: ACTION_MATCHED})

        def transform_chain(name: str) -> dict[str, DataFrame]:
            """One transform and the dimensions loaded from it."""
            if name in star.CRIME_TRANSFORMS:
                transform = star.CRIME_TRANSFORMS[name](fresh)
            else:
                current = self._current(prev, name, star.TRANSFORM_SCHEMAS[name])
                transform = write(name, star.MEMBER_TRANSFORMS[name](current, fresh))
            out = {}
            for dim, (_, _, source) in star.DIMENSIONS.items():
                if source == name and dim not in ON_READ:
                    current_dim = self._current(prev, dim, star.DIMENSION_SCHEMAS[dim])
                    out[dim] = write(dim, star.load_dimension(dim, current_dim, transform))
            return out

        # The five chains are independent, so they run as concurrent Spark jobs.
        dims: dict[str, DataFrame] = {}
        transforms = [*star.CRIME_TRANSFORMS, *star.MEMBER_TRANSFORMS]
        with ThreadPoolExecutor(max_workers=len(transforms)) as pool:
            for result in pool.map(transform_chain, transforms):
                dims.update(result)

        check_dimension_keys(dims)
        run = (prev.run if prev else 0) + 1
        base = prev.base if prev and kind == "refresh" else run
        self.store.write_manifest(RUNS, {"run": run, "kind": kind, "base": base, "seed": self.seed, "tables": written}, run)
        return self.committed(run)


def dimension_key_violations(dims: dict[str, DataFrame]) -> DataFrame:
    """Dimension keys that are NULL or held by more than one member."""
    return union_all([primary_key_violations(df, star.DIMENSIONS[name][0], name) for name, df in dims.items()])


def check_dimension_keys(dims: dict[str, DataFrame]) -> None:
    """Fail on dimension keys that are NULL or repeated."""
    duplicates = dimension_key_violations(dims).limit(5).collect()
    if duplicates:
        raise KeyAuditError(f"dimension keys that are NULL or repeated: {duplicates}")


def fact_orphans(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per fact key value that is NULL or has no dimension member."""
    return union_all([key_orphans(fact, fk, dims[dim], key) for fk, (dim, key) in FACT_KEY_DIMENSIONS.items()])


# ------------------------------------------------------------ sessions of marts

_MARTS: dict[tuple[str, str], CrimeMart] = {}
_MARTS_LOCK = threading.Lock()


def _code_digest() -> str:
    """A digest of this library's source, so a mart built by other code is never reused."""
    package = Path(__file__).resolve().parents[1]
    digest = hashlib.sha1()
    for path in sorted(package.rglob("*.py")):
        digest.update(str(path.relative_to(package)).encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()


def source_fingerprint(spark: SparkSession, source_root: str) -> str:
    """A digest of the extract's files (paths, sizes, modification times) and of the code."""
    files = HadoopFiles(spark)
    fs, root = files._fs(source_root.rstrip("/"))
    entries = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.endswith(".parquet"):
            continue
        it = fs.listFiles(status.getPath(), True)
        while it.hasNext():
            f = it.next()
            entries.append(f"{f.getPath().toString()}|{f.getLen()}|{f.getModificationTime()}")
    return hashlib.sha1("\n".join([_code_digest(), *sorted(entries)]).encode()).hexdigest()[:20]


def mart_for(spark: SparkSession, source_root: str) -> CrimeMart:
    """The mart over the extract in ``source_root``, kept in the shared work area.

    Its folder is named by a fingerprint of the extract's files, so a later
    session over the same, unchanged extract reads the runs already committed,
    and a changed extract gets a mart of its own.
    """
    key = (spark.sparkContext.applicationId, source_root.rstrip("/"))
    with _MARTS_LOCK:
        if key not in _MARTS:
            folder = f"{work_root(spark)}/martwright/marts/{source_fingerprint(spark, source_root)}"
            _MARTS[key] = CrimeMart(spark, folder)
        return _MARTS[key]


def base_snapshot(spark: SparkSession, source_root: str) -> MartSnapshot:
    """The mart after the full load of the base extract (its first run).

    Jobs called from several threads wait for one load instead of racing."""
    mart = mart_for(spark, source_root)
    with mart.lock:
        snap = mart.committed(1)
        if snap is None:
            snap = mart.load_base(Sources(spark, source_root))
        return snap


def refreshed_snapshot(spark: SparkSession, source_root: str) -> MartSnapshot:
    """The mart after the change feed has been applied (its second run)."""
    mart = mart_for(spark, source_root)
    base_snapshot(spark, source_root)
    with mart.lock:
        snap = mart.committed(2)
        if snap is None:
            snap = mart.apply_feed(Sources(spark, source_root))
        return snap
