"""The call store: the six call tables, their search index and the quarantine, kept in sync under one directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from meetmill.functions.analyzers import deserialize_analyzer, serialize_analyzer
from meetmill.functions.lexemes import DEFAULT_ANALYZER, Analyzer
from meetmill.operators.keys import Keys
from meetmill.operators.merge import replace_calls
from meetmill.operators.raw_fields import with_raw_json
from meetmill.operators.search_index import BUCKET, in_search_order, index_calls
from meetmill.schemas import (
    VARIANT,
    CALL_TABLES,
    CALLS,
    INDEX_ROWS,
    LONG,
    RAW_JSON,
    TEXT,
    build_struct,
)
from meetmill.session import scratch_tables, repartition_for_parsing
from meetmill.sources.layouts import NARROW_ROWS, WIDE_ROWS, BucketedLayout, PlainLayout
from meetmill.sources.versions import Dataset, VersionedFolder
from meetmill.tables import CALLS_TABLE, CHILD_TABLES, CallTables, get_call_id_column

SEARCH_INDEX = "search_index"
INDEX_ANALYZER = "index_analyzer"
LOAD_WATERMARKS = "load_marks"
QUARANTINE = "quarantine"
WARNINGS = "validation_warnings"
RECEIPTS = "receipts"

DATASETS = {
    CALLS_TABLE: Dataset(
        StructType(list(CALLS)).add(RAW_JSON, VARIANT),
        "id",
        layout=BucketedLayout(WIDE_ROWS.page_rows, dated_by="call_date"),
    ),
    **{
        name: Dataset(CALL_TABLES[name], "call_id", CALLS_TABLE, NARROW_ROWS)
        for name in CHILD_TABLES
    },
    SEARCH_INDEX: Dataset(
        INDEX_ROWS,
        "call_id",
        CALLS_TABLE,
        PlainLayout(arrange=in_search_order, partition_by=BUCKET),
    ),
    INDEX_ANALYZER: Dataset(build_struct(description=TEXT)),
    # Tracks which documents supplied each call's values, so a late-arriving older document cannot overwrite them.
    LOAD_WATERMARKS: Dataset(
        build_struct(id=LONG, load_seq=LONG, duration_seq=LONG, transcript_seq=LONG),
        "id",
        layout=NARROW_ROWS,
    ),
    QUARANTINE: Dataset(
        build_struct(load_seq=LONG, file_name=TEXT, reason=TEXT, body=TEXT), "load_seq"
    ),
    WARNINGS: Dataset(
        build_struct(load_seq=LONG, file_name=TEXT, field=TEXT, problem=TEXT),
        "load_seq",
    ),
    # Records every document received from a stream, with its call id or rejection reason.
    RECEIPTS: Dataset(
        build_struct(
            load_seq=LONG, file_name=TEXT, size_bytes=LONG, id=LONG, reason=TEXT
        ),
        "load_seq",
    ),
}


def _with_raw_json(tables: CallTables) -> dict[str, DataFrame]:
    return tables._replace(calls=with_raw_json(tables.calls)).by_name()


class CallStore(VersionedFolder):
    """Versioned call tables under ``root``. Until the first write, reads return ``initial`` or empty tables.

    All tables can be read by call id, and calls also by month, without a full scan; see :mod:`meetmill.sources.layouts`.
    The search index is optional. Once it is built, every write updates it using the analyzer that built it.
    """

    def __init__(
        self, spark: SparkSession, root: str, initial: CallTables | None = None
    ):
        super().__init__(spark, root, DATASETS)
        self._initial = initial

    @property
    def exists(self) -> bool:
        return bool(self.paths(CALLS_TABLE))

    @property
    def has_index(self) -> bool:
        return bool(self.paths(INDEX_ANALYZER))

    @property
    def analyzer(self) -> Analyzer:
        """The analyzer (stop words and word normalization) used to build the index, or the default if there is no index."""
        return (
            deserialize_analyzer(self.read(INDEX_ANALYZER).first()["description"])
            if self.has_index
            else DEFAULT_ANALYZER
        )

    def _table(
        self, name: str, ids: Keys | None = None, derived: bool = False
    ) -> DataFrame:
        if self._initial and not self.exists:
            df = self._initial.by_name()[name]
            return ids.pick(df, get_call_id_column(name)) if ids else df
        df = self.lookup(name, ids) if ids else self.read(name)
        return df if derived else df.select(CALL_TABLES[name].names)

    def calls(self, derived: bool = False) -> DataFrame:
        """Read the calls table. With ``derived``, persisted calls also include ``CALL_MONTH`` and ``RAW_JSON``.

        When these columns are present, operators prune month partitions by date range and skip parsing ``raw_data``.
        """
        return self._table(CALLS_TABLE, derived=derived)

    def tables(self, derived: bool = False) -> CallTables:
        return CallTables.from_names(lambda name: self._table(name, derived=derived))

    def calls_among(self, ids: Keys) -> DataFrame:
        """Look up stored calls by id."""
        return self._table(CALLS_TABLE, ids)

    def tables_among(self, ids: Keys) -> CallTables:
        """Return all six tables filtered to the given call ids."""
        return CallTables.from_names(lambda name: self._table(name, ids))

    def create(self) -> None:
        """Write the initial tables, unless the store already exists."""
        if not self.exists:
            self.replace(self.tables())

    def replace(self, tables: CallTables, deleted_df: DataFrame | None = None) -> None:
        """Overwrite all six tables. The calls must be unchanged, apart from deleting those in ``deleted_df.id``."""

        def read_retained_rows(name: str) -> DataFrame:
            df, key = self.read(name), DATASETS[name].key
            return (
                df
                if deleted_df is None
                else df.join(deleted_df.selectExpr(f"id AS {key}"), key, "left_anti")
            )

        overwrites = _with_raw_json(tables)
        if self.has_index:
            overwrites[SEARCH_INDEX] = read_retained_rows(SEARCH_INDEX)
        if self.paths(LOAD_WATERMARKS):
            overwrites[LOAD_WATERMARKS] = read_retained_rows(LOAD_WATERMARKS)
        self.write(overwrites)

    def upsert(
        self,
        updates: CallTables,
        extra_records: Mapping[str, DataFrame] | None = None,
        batch: tuple[str, int] | None = None,
    ) -> None:
        """Upsert calls with their child and index rows, and add ``extra_records`` to other datasets.

        Only the rows for these calls are written, regardless of the store's size.
        """
        overwrites = {}
        changes = dict(extra_records or {})
        if self.exists:
            changes.update(_with_raw_json(updates))
        else:
            overwrites = _with_raw_json(replace_calls(self.tables(), updates))
        with scratch_tables(self.spark) as persist:
            if self.has_index:
                changes[SEARCH_INDEX] = index_calls(
                    repartition_for_parsing(updates.calls, "id"), self.analyzer, persist
                )
            self.write(overwrites, changes, batch)

    def build_index(self, analyzer: Analyzer | None = None) -> None:
        """Rebuild the search index from all stored calls, using the current analyzer by default."""
        analyzer = analyzer or self.analyzer
        serialized_analyzer = serialize_analyzer(analyzer)
        if serialized_analyzer is None:
            raise TypeError(
                f"A store cannot remember an analyzer of type {type(analyzer).__name__}"
            )
        self.create()
        analyzer_df = self.spark.range(1, numPartitions=1).withColumn(
            "description", lit(serialized_analyzer)
        )
        with scratch_tables(self.spark) as persist:
            index_df = index_calls(
                repartition_for_parsing(self.calls(derived=True), "id"),
                analyzer,
                persist,
            )
            self.write({SEARCH_INDEX: index_df, INDEX_ANALYZER: analyzer_df})
