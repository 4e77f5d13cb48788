"""Read edge lists from Hadoop SequenceFiles: one record per edge, with key `src` and value `dst`.

Files whose names start with '_' or '.' (markers, checksums and abandoned attempts) are ignored. A
file is rejected, in its entirety, only if its contents are invalid: it is empty, truncated or
corrupt, or has the wrong format or types. A file that cannot be validated fails the job instead,
whether because of a storage error, a concurrent modification or a codec that Hadoop cannot load.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.plans.checkpoints import (
    MeasuredFrame,
    checkpoint,
    checkpoint_table,
    union_all,
)
from hopspan.plans.joins import balanced_join
from hopspan.plans.scratch import ScratchFolder
from hopspan.plans.sessions import session_with_settings
from hopspan.schemas import EDGES_SCHEMA
from hopspan.sources.folders import escape_glob, get_input_files, has_matching_paths
from hopspan.sources.sequence_format import (
    EMPTY_REASON,
    GOOD,
    SCAN_SCHEMA,
    SET_ASIDE,
    UNCHECKED,
    scan_files,
    scan_pieces,
)

# Files up to this size are read as a single binary value, many per task. Larger ones are streamed.
WHOLE_FILE_BYTES = 32 << 20

# Only Spark's text reader can stream arbitrary bytes from any file system, so large files are read
# as "lines" delimited by this sync marker byte. Each such line must fit in a task's memory.
_SEPARATOR = b"\xff"
# Records must be parsed sequentially from the start of the file, so disable file splitting.
_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "1p",
    "spark.sql.files.openCostInBytes": "1p",
}
# The text reader would try to decompress files with these extensions.
_CODEC_ENDING = "(?i)[.](bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
_PASSTHROUGH = "org.apache.hadoop.io.compress.PassthroughCodec"

# Each attempt reads the remaining unchecked files and may only assign the listed statuses. The
# first ignores read errors. A truncated file fails its sidecar checksum, so the second checks for
# corruption with checksums disabled. The last propagates errors to Spark, which retries then fails.
_STRICT = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}
_NO_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
_ATTEMPTS = [
    (_STRICT | {"ignoreCorruptFiles": True}, [GOOD, SET_ASIDE]),
    (_STRICT | _NO_CHECKSUMS, [SET_ASIDE]),
    (_STRICT, [GOOD, SET_ASIDE]),
]

_FILE_NAME = "substring_index(path, '/', -1)"
_HIDDEN = ("_", ".")
_VERDICT = ["path", "status", "reason", "records", "compressed"]
_WITHDRAWN = f"status <> '{GOOD}' AND records > 0"
_COUNTS = {
    "files": "count(status)",
    "unchecked": f"count_if(status = '{UNCHECKED}')",
    "compressed": f"count_if(status = '{GOOD}' AND compressed)",
    "withdrawn": f"count_if({_WITHDRAWN})",
}


class UnverifiedFilesError(OSError):
    """Raised when files can be neither fully read nor confirmed to be corrupt."""


@dataclass(frozen=True)
class EdgeFiles:
    """Edges (file_name, src, dst) from the valid files, and a validation result for every file.

    `verdicts` is (file_name, records, reason): `records` is set for valid files, else `reason`.
    """

    edges: DataFrame
    verdicts: DataFrame

    @property
    def set_aside(self) -> DataFrame:
        """Return (file_name, reason) for the rejected files."""
        return self.verdicts.where("reason IS NOT NULL").select("file_name", "reason")


def read_edge_folder(spark: SparkSession, path: str) -> EdgeFiles:
    """Validate and read a SequenceFile or a folder of SequenceFiles.

    Tasks validate each file and decode uncompressed ones in the same pass. Valid compressed files
    are then read with Hadoop's reader. The number of Spark jobs does not grow with the file count.
    """
    if not has_matching_paths(spark, path):
        raise FileNotFoundError(f"the input path {path} does not exist")
    patterns, edge_dfs, status_dfs = [path], [], []
    for options, accepted in _ATTEMPTS:
        rows, file_statuses = _scan_files(spark, patterns, options, accepted)
        edge_dfs.append(_get_uncompressed_edges(rows, file_statuses))
        if (compressed := _filter_compressed_files(file_statuses)).rows:
            compressed_edges = _read_with_hadoop(
                spark, ",".join(_collect_glob_patterns(compressed))
            )
            edge_dfs.append(_validate_record_counts(compressed, compressed_edges))
        status_dfs.append(file_statuses.frame.where(f"status <> '{UNCHECKED}'"))
        unchecked = file_statuses.where(
            f"status = '{UNCHECKED}'", file_statuses.metrics["unchecked"]
        )
        if not unchecked.rows:
            break
        patterns = _collect_glob_patterns(unchecked)
    _raise_if_unverified(unchecked)
    return _build_edge_files(union_all(edge_dfs), union_all(status_dfs), _FILE_NAME)


def decode_edge_files(files: DataFrame) -> EdgeFiles:
    """Validate and read SequenceFiles stored in a table as (file_name, file_bytes) rows.

    Tasks decode uncompressed files and stage compressed ones in a shared scratch folder for Hadoop.
    """
    visible_files = files.where(f"left(file_name, 1) NOT IN {_HIDDEN}").select(
        "file_name", "file_bytes"
    )
    rows = checkpoint_table(
        visible_files.mapInArrow(partial(scan_files, stage=True), SCAN_SCHEMA),
        **_COUNTS,
    )
    file_statuses = MeasuredFrame(
        rows.frame.where("status IS NOT NULL"), rows.metrics["files"], rows.metrics
    )
    edges = _get_uncompressed_edges(rows.frame, file_statuses)
    if (compressed := _filter_compressed_files(file_statuses)).rows:
        edges = edges.union(
            _validate_record_counts(compressed, _read_staged_files(compressed))
        )
    return _build_edge_files(edges, file_statuses.frame, "path")


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read (src, dst) directly with Hadoop's reader. The files must be known to be valid."""
    return spark.createDataFrame(
        spark.sparkContext.sequenceFile(path), EDGES_SCHEMA, verifySchema=False
    )


def _scan_files(
    spark: SparkSession, patterns: list[str], options: dict, accepted: list[str]
) -> tuple[DataFrame, MeasuredFrame]:
    """Scan the non-hidden files and return their `SCAN_SCHEMA` rows and a status for each file."""
    is_visible = f"left({_FILE_NAME}, 1) NOT IN {_HIDDEN}"
    files = (
        spark.read.options(**options)
        .load(patterns, format="binaryFile")
        .where(is_visible)
    )
    listing = spark.createDataFrame(
        pa.table({"uri": pa.array(get_input_files(files), pa.string())})
    )
    listing = listing.selectExpr(_uri_to_path_expr("uri")).where(is_visible)

    small_files = files.where(f"length <= {WHOLE_FILE_BYTES}").select("path", "content")
    scans = [small_files.mapInArrow(partial(scan_files, stage=False), SCAN_SCHEMA)]
    extensions = (
        files.where(f"length > {WHOLE_FILE_BYTES}")
        .selectExpr(_codec_extension_expr("path"))
        .distinct()
    )
    scans += [
        _stream(spark, patterns, dict(options), ext) for (ext,) in extensions.collect()
    ]
    rows = union_all(checkpoint_table(scan).frame for scan in scans)

    # Spark's readers skip empty files, so a listed file with a null length is empty.
    file_statuses = listing.join(files.select("path", "length"), "path", "full")
    file_statuses = file_statuses.join(
        rows.where("status IS NOT NULL").select(*_VERDICT), "path", "full"
    )
    is_empty = F.expr("status IS NULL AND length IS NULL")
    status = F.col("status")
    status = (
        F.when(is_empty, SET_ASIDE)
        .when(status.isin(accepted), status)
        .otherwise(UNCHECKED)
    )
    reason = F.when(is_empty, EMPTY_REASON).otherwise(F.col("reason"))
    return rows, checkpoint(
        file_statuses.withColumns({"status": status, "reason": reason}), **_COUNTS
    )


def _stream(
    spark: SparkSession, patterns: list[str], options: dict, ending: str
) -> DataFrame:
    """Scan large files with codec extension `ending` ("" for none). No other files are opened."""
    options |= {"lineSep": _SEPARATOR.decode("latin-1"), "encoding": "ISO-8859-1"}
    if ending:
        options["io.compression.codecs"] = _PASSTHROUGH
        # The name of this option differs between Hadoop builds.
        options[getattr(spark._jvm, _PASSTHROUGH).OPT_EXTENSION] = ending.lower()
    lines = (
        session_with_settings(spark, _ONE_FILE_PER_TASK)
        .read.options(**options)
        .text(patterns)
    )
    lines = lines.where(
        f"_metadata.file_size > {WHOLE_FILE_BYTES}"
        f" AND left(_metadata.file_name, 1) NOT IN {_HIDDEN}"
        f" AND {_codec_extension_expr('_metadata.file_name')} = '{ending}'"
    )
    chunks = lines.selectExpr(
        _uri_to_path_expr("_metadata.file_path"),
        "_metadata.file_size AS size",
        "binary(value) AS piece",
    )
    return chunks.mapInArrow(partial(scan_pieces, separator=_SEPARATOR), SCAN_SCHEMA)


def _get_uncompressed_edges(rows: DataFrame, file_statuses: MeasuredFrame) -> DataFrame:
    """Return (path, src, dst), excluding edges from files whose scan failed partway through."""
    edges = rows.where("src IS NOT NULL").select("path", "src", "dst")
    if (
        failed_files := file_statuses.where(
            _WITHDRAWN, file_statuses.metrics["withdrawn"]
        )
    ).rows:
        edges = balanced_join(edges, failed_files.select("path"), ["path"], "left_anti")
    return edges


def _collect_glob_patterns(files: MeasuredFrame) -> list[str]:
    return [
        escape_glob(path)
        for path in files.frame.select("path").toArrow()["path"].to_pylist()
    ]


def _filter_compressed_files(file_statuses: MeasuredFrame) -> MeasuredFrame:
    return file_statuses.where(
        f"status = '{GOOD}' AND compressed", file_statuses.metrics["compressed"]
    )


def _read_with_hadoop(spark: SparkSession, patterns: str) -> DataFrame:
    edges = read_edges(spark, patterns).selectExpr(
        "input_file_name() AS path", "src", "dst"
    )
    return checkpoint_table(edges).frame


def _read_staged_files(files: MeasuredFrame) -> DataFrame:
    spark = files.frame.sparkSession
    key_expr = "md5(path) AS file"
    scratch = ScratchFolder(spark, "files")
    writer = files.frame.selectExpr(key_expr, "string(staged)").write.partitionBy(
        "file"
    )
    writer.options(maxRecordsPerFile=1, compression="none").text(
        f"{scratch.path}/staged"
    )
    edges = _read_with_hadoop(
        spark, f"{escape_glob(scratch.path)}/staged/file=*/part-*"
    )
    scratch.release()
    keyed_edges = edges.selectExpr(
        "substr(split_part(path, '/', -2), 6) AS file", "src", "dst"
    )
    return balanced_join(keyed_edges, files.select(key_expr, "path"), ["file"]).select(
        "path", "src", "dst"
    )


def _validate_record_counts(files: MeasuredFrame, edges: DataFrame) -> DataFrame:
    """Return `edges`, raising if any file's edge count differs from its scanned record count."""
    counts = files.frame.join(
        group_and_aggregate(edges, "path", found="count(1)"), "path", "full"
    )
    _raise_if_unverified(
        checkpoint(counts.where("NOT records <=> coalesce(found, 0)").select("path"))
    )
    return edges


def _raise_if_unverified(files: MeasuredFrame) -> None:
    if files.rows:
        examples = ", ".join(row.path for row in files.frame.select("path").take(3))
        raise UnverifiedFilesError(
            f"could not read {files.rows} files in full, such as {examples}"
        )


def _build_edge_files(
    edges: DataFrame, file_statuses: DataFrame, name_expr: str
) -> EdgeFiles:
    name_expr = f"{name_expr} AS file_name"
    records_expr = f"if(status = '{GOOD}', records, NULL) AS records"
    file_statuses = file_statuses.selectExpr(name_expr, records_expr, "reason")
    return EdgeFiles(edges.selectExpr(name_expr, "src", "dst"), file_statuses)


def _codec_extension_expr(column: str) -> str:
    return f"regexp_extract({column}, '{_CODEC_ENDING}', 0)"


def _uri_to_path_expr(uri: str) -> str:
    return f"replace(url_decode(replace({uri}, '+', '%2B')), ':///', ':/') AS path"
