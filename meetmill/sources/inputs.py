"""Readers for downloaded files: manifests, saved pages, transcription results and call documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    json_object_keys,
    lit,
    row_number,
    shiftleft,
    shiftright,
    spark_partition_id,
    substring_index,
    unix_millis,
    zeroifnull,
)

from meetmill.functions.filenames import (
    AUXILIARY_SUFFIXES,
    FINAL_SUFFIX,
    extract_call_id,
)
from meetmill.schemas import (
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TEXT_ARRAY,
    TRANSCRIPTIONS,
    build_struct,
    records,
)
from meetmill.session import materialize, scratch_tables
from meetmill.sources.datasets import JSON_OPTIONS
from meetmill.sources.whole_files import list_files, read_files

MANIFEST_ENTRY = build_struct(
    entry_no=LONG,
    id=TEXT,
    url=TEXT,
    title=TEXT,
    date=TEXT,
    date_formatted=TEXT,
    duration=TEXT,
)
TRANSCRIPTION_RESULT = build_struct(
    transcription_id=LONG,
    call_id=TEXT,
    audio_channels=INT,
    utterances=records(
        speaker=TEXT, channel=TEXT, start=LONG, end=LONG, text=TEXT, confidence=DOUBLE
    ),
)

_TIE_BITS = 21


def _with_sequence_number(listing: DataFrame, number: Column | None) -> DataFrame:
    """Add a ``number`` column, by default a unique sequence number ordered by ``(modified_at, file_path)``.

    The default is the modification time in milliseconds shifted left by ``_TIE_BITS``, or the previous file's number
    plus one, whichever is greater. This keeps a file's number stable when files with other timestamps are added or
    removed. Each range partition is numbered separately, and only its row count and last number are combined globally.
    """
    if number is not None:
        return listing.withColumn("number", number)
    sort_cols = ["modified_at", "file_path"]
    with scratch_tables(listing.sparkSession) as persist:
        partitioned_df = (
            persist(listing)
            .repartitionByRange(*sort_cols)
            .withColumn("range", spark_partition_id())
        )
        partitioned_df = materialize(partitioned_df, "file-ranges")
    partition_window = Window.partitionBy("range").orderBy(*sort_cols)
    global_window = Window.orderBy("range")
    ranked_df = partitioned_df.withColumn(
        "place", row_number().over(partition_window)
    ).withColumn(
        "base",
        F.max(shiftleft(unix_millis("modified_at"), _TIE_BITS) - col("place")).over(
            partition_window
        ),
    )
    prior_max = F.max(col("base") - col("before")).over(
        global_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        ranked_df.groupBy("range")
        .agg(count("*").alias("files"), F.max("base").alias("base"))
        .withColumn("before", F.sum("files").over(global_window) - col("files"))
        .select("range", (prior_max + col("before")).alias("reached"))
    )
    return ranked_df.join(offsets_df, "range").selectExpr(
        *listing.columns, "greatest(base, reached) + place AS number"
    )


def assign_load_seq(
    listing: DataFrame,
    load_seq: Column | None = None,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Select the top-level ``_final.json`` files in a listing and assign each a ``load_seq``.

    Files are ordered oldest first and then by name, unless ``load_seq`` provides an expression over ``file_path`` and
    ``modified_at``. Within the same millisecond, new files follow those already numbered in ``existing_df``.
    """
    final_files_df = listing.filter(
        col("file_path").endswith(FINAL_SUFFIX) & ~col("file_path").contains("/")
    )
    files_df = _with_sequence_number(final_files_df, load_seq)
    if existing_df is not None and load_seq is None:
        existing_counts_df = existing_df.groupBy(
            shiftright("load_seq", _TIE_BITS).alias("millisecond")
        ).count()
        files_df = files_df.join(
            existing_counts_df,
            shiftright("number", _TIE_BITS) == col("millisecond"),
            "left",
        )
        files_df = files_df.withColumn("number", col("number") + zeroifnull("count"))
    return files_df.select(
        col("number").cast("long").alias("load_seq"), *listing.columns
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read manifest files, each containing a JSON array of entries. Ids may be numbers or strings.

    Entries without an ``entry_no`` are numbered in array order. Malformed JSON raises an error, because
    skipping the file would silently drop all its calls.
    """
    entries_df = spark.read.schema(MANIFEST_ENTRY).json(
        path, multiLine=True, mode="FAILFAST"
    )
    return entries_df.selectExpr(
        "coalesce(entry_no, monotonically_increasing_id() + 1) AS entry_no",
        "id AS call_id",
        "url",
        "title",
        "date AS date_text",
        "date_formatted",
        "duration",
    )


def _cast_utterances(col_name: str = "utterances") -> Column:
    return col(col_name).cast(TRANSCRIPTIONS["utterances"].dataType).alias("utterances")


def read_transcription_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read speech-to-text results from JSON Lines, where each record includes its transcription id and call id."""
    return (
        spark.read.schema(TRANSCRIPTION_RESULT)
        .json(path, mode="FAILFAST")
        .select(
            "transcription_id",
            "call_id",
            col("_metadata.file_modification_time").alias("received_at"),
            "audio_channels",
            _cast_utterances(),
        )
    )


def _read_call_files(
    spark: SparkSession,
    folder: str,
    kind: str,
    number: Column | None,
    listing: DataFrame | None,
) -> DataFrame:
    """Read and number the files of one kind under a download directory, parsing ``call_id`` from each file name."""
    listing = list_files(spark, folder, recursive=True) if listing is None else listing
    call_id = extract_call_id(
        substring_index("file_path", "/", -1), AUXILIARY_SUFFIXES[kind]
    )
    return read_files(
        _with_sequence_number(
            listing.withColumn("call_id", call_id).dropna(subset="call_id"), number
        ),
        folder,
    )


def read_transcription_files(
    spark: SparkSession, folder: str, listing: DataFrame | None = None
) -> DataFrame:
    """Read speech-to-text results under a download directory, numbered oldest first. Truncated files are skipped."""
    schema = build_struct(
        audio_channels=INT, utterances=TRANSCRIPTION_RESULT["utterances"].dataType
    )
    files_df = _read_call_files(spark, folder, "transcript_details", None, listing)
    valid_df = files_df.filter(json_object_keys("content").isNotNull())
    return valid_df.withColumn(
        "result", from_json("content", schema, JSON_OPTIONS)
    ).select(
        col("number").alias("transcription_id"),
        "call_id",
        col("modified_at").alias("received_at"),
        "result.audio_channels",
        _cast_utterances("result.utterances"),
    )


def read_pages(
    spark: SparkSession,
    folder: str,
    page_id: Column | None = None,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Read the saved HTML pages under a download directory, one row per file.

    Pages are numbered oldest first, unless ``page_id`` provides an expression over ``file_path`` and ``modified_at``.
    ``request_urls`` is null because the files do not record a page's requests.
    """
    return _read_call_files(spark, folder, "page", page_id, listing).select(
        col("number").alias("page_id"),
        "call_id",
        col("modified_at").alias("saved_at"),
        col("content").alias("html"),
        lit(None).cast(TEXT_ARRAY).alias("request_urls"),
    )


def read_documents(
    spark: SparkSession,
    folder: str,
    load_seq: Column | None = None,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Read a directory's top-level ``_final.json`` files as raw text, one document per file.

    See :func:`assign_load_seq` for the load order. To avoid listing the directory, pass a ``listing`` with the
    columns of :func:`list_files`, such as an object store inventory.
    """
    listing = list_files(spark, folder) if listing is None else listing
    return read_files(assign_load_seq(listing, load_seq), folder).selectExpr(
        "load_seq", "file_path AS file_name", "content AS body", "modified_at"
    )
