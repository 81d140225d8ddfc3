"""Audit the download folder from a file listing, without accessing the files themselves."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    when,
    zeroifnull,
)

from meetmill.functions.filenames import (
    AUXILIARY_SUFFIXES,
    FINAL_SUFFIX,
    LEGACY_FINAL_SUFFIX,
    SEPARATOR,
    extract_call_id,
    size_label,
)
from meetmill.functions.lists import coalesce_array
from meetmill.operators.manifest import manifest_call_ids

FETCHED_KINDS = ("page", "audio", "transcript")


def saved_artifacts(
    files: DataFrame, kinds: Sequence[str] = FETCHED_KINDS
) -> DataFrame:
    """Return ``(call_id, kind, file_path)`` for files directly inside a call's folder and named with its call ID."""
    path = col("file_path")
    call_files = files.filter(array_size(split(path, "/")) == 2).withColumn(
        "call_id", extract_call_id(substring_index(path, "/", 1))
    )
    suffixes = {
        kind: concat(lit(SEPARATOR), "call_id", lit(AUXILIARY_SUFFIXES[kind]))
        for kind in kinds
    }
    kind = coalesce(
        *(when(path.endswith(suffix), kind) for kind, suffix in suffixes.items())
    )
    return call_files.select("call_id", kind.alias("kind"), "file_path").dropna()


def missing_artifacts(
    manifest: DataFrame, files: DataFrame, kinds: Sequence[str] = FETCHED_KINDS
) -> DataFrame:
    """Return one row per missing artifact kind for each call in the manifest."""
    saved_kinds = (
        saved_artifacts(files, kinds)
        .groupBy("call_id")
        .agg(collect_set("kind").alias("saved"))
    )
    missing_kinds = array_except(lit(list(kinds)), coalesce_array("saved"))
    return (
        manifest_call_ids(manifest)
        .join(saved_kinds, "call_id", "left")
        .select("call_id", explode(missing_kinds).alias("kind"))
    )


def finished_ids(files: DataFrame) -> DataFrame:
    """Return the distinct IDs of calls that have a final document."""
    root_files = files.filter(~col("file_path").contains("/"))
    return (
        root_files.select(
            extract_call_id(col("file_path"), FINAL_SUFFIX).alias("call_id")
        )
        .dropna()
        .distinct()
    )


def plan_file_moves(files: DataFrame) -> DataFrame:
    """Return the target path of each root-level file in a legacy layout, and whether that path already exists.

    Documents with the legacy suffix get the current suffix, and auxiliary files move into their call's folder.
    """
    path = col("file_path")
    suffix_pattern = "|".join(map(re.escape, AUXILIARY_SUFFIXES.values()))
    stem = regexp_extract(
        path, rf"(?s)\A(.*{SEPARATOR}.*{SEPARATOR}.*?)(?:{suffix_pattern})\z", 1
    )
    target = when(
        stem != "", concat_ws("/", substring_index(stem, SEPARATOR, -2), path)
    ).otherwise(
        regexp_replace(path, re.escape(LEGACY_FINAL_SUFFIX) + r"\z", FINAL_SUFFIX)
    )
    moves = (
        files.filter(~path.contains("/"))
        .select(path, target.alias("target_path"))
        .filter("target_path != file_path")
    )
    existing_paths = files.selectExpr(
        "file_path AS target_path", "true AS target_taken"
    )
    return (
        moves.join(existing_paths, "target_path", "left")
        .select(*moves.columns, "target_taken")
        .fillna(False)
    )


def _usage_per_finished_call(files: DataFrame) -> DataFrame:
    path = col("file_path")
    folder = when(path.contains("/"), substring_index(path, "/", 1))
    call_id = when(folder.isNull(), extract_call_id(path, FINAL_SUFFIX)).otherwise(
        extract_call_id(folder)
    )
    folder_usage = files.groupBy(call_id.alias("call_id"), folder.alias("folder")).agg(
        count("*").alias("files"), F.sum("size_bytes").alias("bytes")
    )
    is_auxiliary = col("folder").isNotNull()
    call_usage = folder_usage.groupBy("call_id").agg(
        F.sum(when(~is_auxiliary, col("files"))).alias("documents"),
        count("folder").alias("folders"),
        F.sum(when(is_auxiliary, col("files"))).alias("file_count"),
        F.sum(when(is_auxiliary, col("bytes"))).alias("total_bytes"),
    )
    return call_usage.filter("call_id IS NOT NULL AND documents > 0")


def reclaimable_storage(files: DataFrame) -> DataFrame:
    """Return the count and size of auxiliary files for each call whose final document makes them redundant."""
    return (
        _usage_per_finished_call(files)
        .filter("folders > 0")
        .select(
            "call_id",
            "file_count",
            "total_bytes",
            size_label(col("total_bytes")).alias("size_label"),
        )
    )


def reclaimable_totals(files: DataFrame) -> DataFrame:
    """Return one row counting the folders and bytes a cleanup would free and the final documents it would keep."""
    total_bytes = zeroifnull(F.sum("total_bytes"))
    return _usage_per_finished_call(files).agg(
        zeroifnull(F.sum("folders")).alias("total_folders"),
        total_bytes.alias("total_bytes"),
        size_label(total_bytes).alias("size_label"),
        zeroifnull(F.sum("documents")).alias("documents_kept"),
    )
