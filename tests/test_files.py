"""Tests for readers, writers and the CLI. All corrupt files and lines are synthetic."""

import json
import struct
from contextlib import nullcontext

import pyarrow as pa
import pytest
from py4j.java_gateway import GatewayClient

import hopspan
from hopspan.__main__ import main
from hopspan.jobs import edge_tables, histogram
from hopspan.queries.__main__ import main as query_main
from hopspan.schemas import HISTOGRAM_SCHEMA
from hopspan.sources import sequence_files, sequence_format
from hopspan.sources.edge_text import read_edge_lines
from hopspan.sources.sequence_files import decode_edge_files
from tests.datasets import build_sequence_file
from tests.support import MAX_ID, MIN_ID, create_df, job_group, random_edges, rows

FILES_SCHEMA = "file_name string, file_bytes binary"
DIAMOND_EDGES = [(1, 2), (1, 3), (2, 4), (3, 4)]
# IDs whose bytes look like a sync escape or the two length fields of a record header.
AMBIGUOUS_BYTE_EDGES = [(-1, -1), (16 << 32 | 8, 16 << 32 | 8), (MIN_ID, MAX_ID)]


def write_with_hadoop(spark, path, edges, compression="NONE", codec="DefaultCodec"):
    hadoop = spark._jvm.org.apache.hadoop
    conf = spark._jsc.hadoopConfiguration()
    hadoop_path = hadoop.fs.Path(str(path))
    long_writable = hadoop.io.LongWritable
    metadata = hadoop.io.SequenceFile.Metadata()
    metadata.set(hadoop.io.Text("note"), hadoop.io.Text("long " * 40))
    writer = hadoop.io.SequenceFile.createWriter(
        hadoop_path.getFileSystem(conf),
        conf,
        hadoop_path,
        long_writable().getClass(),
        long_writable().getClass(),
        hadoop.io.SequenceFile.CompressionType.valueOf(compression),
        hadoop.io.compress.CompressionCodecFactory(conf).getCodecByName(codec),
        None,
        metadata,
    )
    for record_number, (src, dst) in enumerate(edges, start=1):
        writer.append(long_writable(src), long_writable(dst))
        if record_number % 9 == 0:
            writer.sync()
    writer.close()


def read_output_text(output_dir) -> str:
    [part_file] = output_dir.glob("part-*")
    return part_file.read_text()


@pytest.fixture(params=["folder", "large_files", "table"])
def read_files(spark, request, monkeypatch):
    """Return a reader for a folder of edge files, parametrized over each read strategy."""
    if request.param == "large_files":
        monkeypatch.setattr(sequence_files, "WHOLE_FILE_BYTES", 100)
        spark = spark.newSession()
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    if request.param != "table":
        return lambda folder: hopspan.read_edge_folder(spark, str(folder))
    return lambda folder: decode_edge_files(
        create_df(
            spark,
            [(file.name, file.read_bytes()) for file in folder.iterdir()],
            FILES_SCHEMA,
        )
    )


def test_reads_all_codecs_and_quarantines_only_corrupt_files(
    spark, tmp_path, read_files
):
    edges = AMBIGUOUS_BYTE_EDGES + random_edges(31, 20, 25)
    formats = [("NONE", "Default"), ("RECORD", "Default"), ("RECORD", "Snappy")]
    formats += [
        ("BLOCK", codec) for codec in ("Default", "Gzip", "BZip2", "Snappy", "Lz4")
    ]
    file_names = [f"{compression}, [{codec}] 100%" for compression, codec in formats]
    for name, options in zip(file_names, formats):
        write_with_hadoop(spark, tmp_path / name, edges, *options)
    write_with_hadoop(spark, tmp_path / "no records", [], "BLOCK", "Lz4")
    for compression in ("BLOCK", "NONE", "RECORD"):
        write_with_hadoop(
            spark,
            truncated_file := tmp_path / compression,
            edges,
            compression,
            "Snappy",
        )
        truncated_file.write_bytes(truncated_file.read_bytes()[:-3])

    files = read_files(tmp_path)
    assert rows(files.edges) == rows(
        (name, *edge) for name in file_names for edge in edges
    )
    assert rows(files.set_aside) == [
        (name, "cut off or damaged") for name in ("BLOCK", "NONE", "RECORD")
    ]
    record_counts = dict(
        rows(files.verdicts.dropna(subset="records").select("file_name", "records"))
    )
    assert record_counts == dict.fromkeys(file_names, len(edges)) | {"no records": 0}


def test_read_fails_on_unknown_codec(spark, tmp_path, read_files):
    write_with_hadoop(spark, tmp_path / "_known", DIAMOND_EDGES, "BLOCK", "Snappy")
    unknown_codec_bytes = (
        (tmp_path / "_known").read_bytes().replace(b"SnappyCodec", b"MadeUpCodec")
    )
    (tmp_path / "edges").write_bytes(unknown_codec_bytes)
    with pytest.raises(Exception, match="MadeUpCodec"):
        rows(read_files(tmp_path).edges)


def test_reads_valid_files_without_validation(spark, tmp_path):
    write_with_hadoop(
        spark, tmp_path / "edges", AMBIGUOUS_BYTE_EDGES, "BLOCK", "Snappy"
    )
    assert rows(hopspan.read_edges(spark, str(tmp_path))) == rows(AMBIGUOUS_BYTE_EDGES)


def test_quarantines_truncated_file_unless_it_ends_at_record_boundary(spark):
    file_bytes = build_sequence_file(DIAMOND_EDGES)
    counts_by_boundary = {
        len(build_sequence_file(DIAMOND_EDGES[:count])): count for count in range(5)
    }
    counts_by_boundary[len(build_sequence_file(DIAMOND_EDGES[:2])) + 20] = 2
    truncated_files = [
        (str(size), file_bytes[:size]) for size in range(len(file_bytes) + 1)
    ]
    files = decode_edge_files(create_df(spark, truncated_files, FILES_SCHEMA))
    quarantined_sizes = {int(name) for name, _ in rows(files.set_aside)}
    assert (
        quarantined_sizes == set(range(len(file_bytes) + 1)) - counts_by_boundary.keys()
    )
    assert rows(files.edges) == rows(
        (str(size), *edge)
        for size, count in counts_by_boundary.items()
        for edge in DIAMOND_EDGES[:count]
    )


def test_import_quarantines_entire_truncated_file(spark, tmp_path):
    (tmp_path / "cut").write_bytes(build_sequence_file(DIAMOND_EDGES * 20)[:-3])
    (tmp_path / "good").write_bytes(build_sequence_file([(8, 9)]))
    files = hopspan.read_edge_folder(spark, str(tmp_path))
    imported_df = edge_tables.import_edge_files(files, str(tmp_path / "out"))
    assert rows(imported_df) == [("good", 8, 9)]
    quarantine_df = spark.read.parquet(str(tmp_path / "out/set_aside"))
    assert rows(quarantine_df) == [("cut", "cut off or damaged")]


def test_quarantines_large_file_with_mid_file_corruption(spark, tmp_path):
    header = build_sequence_file([])
    without_sync, with_sync = (
        build_sequence_file(edges)[len(header) :]
        for edges in (DIAMOND_EDGES[:2], DIAMOND_EDGES)
    )
    half_body = (without_sync * 2000 + with_sync) * 900
    (tmp_path / "large").write_bytes(header + half_body + b"made-up damage" + half_body)
    assert (tmp_path / "large").stat().st_size > 160 << 20
    (tmp_path / "good").write_bytes(build_sequence_file([(8, 9)]))
    files = hopspan.read_edge_folder(spark, str(tmp_path))
    assert rows(files.set_aside) == [("large", "cut off or damaged")]
    assert rows(files.edges) == [("good", 8, 9)]


def test_reads_all_records_from_valid_file_larger_than_one_split(spark, tmp_path):
    header = build_sequence_file([])
    without_sync, with_sync = (
        build_sequence_file(edges)[len(header) :]
        for edges in (DIAMOND_EDGES[:2], AMBIGUOUS_BYTE_EDGES)
    )
    (tmp_path / "large").write_bytes(header + (without_sync * 2000 + with_sync) * 400)
    assert (tmp_path / "large").stat().st_size > sequence_files.WHOLE_FILE_BYTES
    counts_df = (
        hopspan.read_edge_folder(spark, str(tmp_path))
        .edges.groupBy("src", "dst")
        .count()
    )
    assert rows(counts_df) == rows(
        [
            (1, 2, 800_000),
            (1, 3, 800_000),
            *((*edge, 400) for edge in AMBIGUOUS_BYTE_EDGES),
        ]
    )


def test_quarantines_invalid_files_by_content_regardless_of_extension(
    tmp_path, read_files
):
    valid_files = {
        "a.gz": (1, 8),
        "b.snappy": (2, 255),
        "c.BZ2": (8, 8),
        "d.zstd": (3, 10),
        "e+é": (4, 5),
    }
    for name, edge in valid_files.items():
        (tmp_path / name).write_bytes(build_sequence_file([edge]))
    file_bytes = build_sequence_file(DIAMOND_EDGES * 100)
    (tmp_path / "hole").write_bytes(file_bytes[:3000] + bytes(3000) + file_bytes[6000:])
    (tmp_path / "notes").write_text("\ufeff" + "1 2\n" * 100)
    (tmp_path / "void").touch()
    (tmp_path / "_metadata").write_bytes(file_bytes)

    files = read_files(tmp_path)
    assert rows(files.edges) == rows(
        (name, *edge) for name, edge in valid_files.items()
    )
    assert rows(files.set_aside) == [
        ("hole", "cut off or damaged"),
        ("notes", "not a SequenceFile"),
        ("void", "has no bytes"),
    ]


def test_reads_file_with_large_header(spark, tmp_path):
    file_bytes = build_sequence_file(DIAMOND_EDGES)
    value_size = 65 << 20
    metadata_entry = (
        b"\x04note" + struct.pack(">Bi", 140, value_size) + b"x" * value_size
    )
    (tmp_path / "edges").write_bytes(
        file_bytes[:74] + struct.pack(">i", 1) + metadata_entry + file_bytes[78:]
    )
    files = hopspan.read_edge_folder(spark, str(tmp_path))
    assert rows(files.verdicts) == [("edges", 4, None)]
    assert rows(files.edges.drop("file_name")) == rows(
        hopspan.read_edges(spark, str(tmp_path))
    )


@pytest.mark.parametrize("whole_file_bytes", [10, 1000])
def test_read_fails_on_filesystem_checksum_error(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(sequence_files, "WHOLE_FILE_BYTES", whole_file_bytes)
    # Simulate corruption that only the filesystem checksum can detect.
    write_with_hadoop(spark, corrupt_file := tmp_path / "changed", DIAMOND_EDGES)
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:-1] + b"\x07")
    lenient_session = spark.newSession()
    lenient_session.conf.set("spark.sql.files.ignoreCorruptFiles", True)
    with pytest.raises(Exception, match="Checksum"):
        hopspan.read_edge_folder(lenient_session, str(tmp_path))


@pytest.mark.parametrize("lost", [3, 25])
def test_partial_read_is_marked_unchecked_instead_of_corrupt(lost):
    file_bytes = build_sequence_file(DIAMOND_EDGES)
    chunk_batch = pa.record_batch(
        {"path": ["edges"], "size": [len(file_bytes)], "piece": [file_bytes[:-lost]]}
    )
    *_, status_batch = sequence_format.scan_pieces(
        [chunk_batch], separator=file_bytes[-lost:][:1]
    )
    assert status_batch["status"].to_pylist() == [sequence_format.UNCHECKED]


@pytest.mark.parametrize("failures", [2, 3], ids=["for_a_while", "for_good"])
def test_retries_interrupted_read_up_to_attempt_limit(
    spark, tmp_path, monkeypatch, failures
):
    original_stream = sequence_files._stream
    attempts = []

    def flaky_stream(*args):
        attempts.append(scanned_df := original_stream(*args))
        if len(attempts) > failures:
            return scanned_df
        return scanned_df.replace(
            sequence_format.GOOD, sequence_format.UNCHECKED, "status"
        )

    monkeypatch.setattr(sequence_files, "WHOLE_FILE_BYTES", 10)
    monkeypatch.setattr(sequence_files, "_stream", flaky_stream)
    (tmp_path / "edges").write_bytes(build_sequence_file(DIAMOND_EDGES))
    with (
        pytest.raises(sequence_files.UnverifiedFilesError)
        if failures == 3
        else nullcontext()
    ):
        files = hopspan.read_edge_folder(spark, str(tmp_path))
        assert (
            rows(files.edges.drop("file_name")) == DIAMOND_EDGES
            and rows(files.set_aside) == []
        )


def test_job_and_jvm_call_counts_do_not_scale_with_file_count(
    spark, tmp_path, monkeypatch
):
    write_with_hadoop(spark, tmp_path / "packed", DIAMOND_EDGES, "BLOCK")
    uncompressed = build_sequence_file(DIAMOND_EDGES)
    payloads = [
        uncompressed,
        uncompressed[:-1],
        b"",
        (tmp_path / "packed").read_bytes(),
    ]
    commands = []
    original_send = GatewayClient.send_command

    def record_command(client, command, **kwargs):
        commands.append(command)
        return original_send(client, command, **kwargs)

    def count_jobs_and_jvm_calls(file_count: int) -> tuple[int, int]:
        (folder := tmp_path / str(file_count)).mkdir()
        for i in range(file_count):
            (folder / str(i)).write_bytes(payloads[i % 4])
        commands.clear()
        with job_group(spark) as group_id:
            assert (
                hopspan.read_edge_folder(spark, str(folder)).edges.count()
                == 2 * file_count
            )
        jvm_calls = sum(command.startswith(("c\n", "a\n")) for command in commands)
        return (
            len(spark.sparkContext.statusTracker().getJobIdsForGroup(group_id)),
            jvm_calls,
        )

    monkeypatch.setattr(GatewayClient, "send_command", record_command)
    (baseline_jobs, baseline_calls), (jobs, calls) = count_jobs_and_jvm_calls(
        4
    ), count_jobs_and_jvm_calls(160)
    assert jobs <= baseline_jobs + 2 and calls <= baseline_calls + 20


def test_uncompressed_files_are_read_only_once(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(sequence_files, "read_edges")
    (tmp_path / "edges").write_bytes(build_sequence_file(DIAMOND_EDGES))
    assert (
        rows(hopspan.read_edge_folder(spark, str(tmp_path)).edges.drop("file_name"))
        == DIAMOND_EDGES
    )


def test_text_import_quarantines_malformed_lines(spark, tmp_path):
    (tmp_path / "dump.txt").write_bytes(b"# links\r\n1\t2\r\n 3 x\r\n\n+04 -5")
    edge_tables.import_edge_lines(
        read_edge_lines(spark, str(tmp_path / "dump.txt")), str(tmp_path)
    )
    assert rows(spark.read.parquet(str(tmp_path / "edges"))) == [(1, 2), (4, -5)]
    assert rows(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        ("dump.txt", 2, " 3 x\r")
    ]


def test_histogram_lines_are_in_numeric_order(spark, tmp_path):
    histogram_df = create_df(
        spark, [(10, 1), (2, 30), (0, 4)], HISTOGRAM_SCHEMA
    ).repartition(3)
    hopspan.write_histogram(histogram_df, str(tmp_path / "out"))
    assert read_output_text(tmp_path / "out") == "0\t4\n2\t30\n10\t1\n"
    assert rows(hopspan.read_histogram(spark, str(tmp_path / "out"))) == rows(
        histogram_df
    )


def test_visits_snapshot_round_trips_and_rejects_overwrite(spark, tmp_path):
    visits_df = create_df(
        spark, [(3, MAX_ID, 1)], "distance int, id bigint, source int"
    )
    path = str(tmp_path / "visits")
    assert rows(hopspan.snapshot_visits(visits_df, path)) == [(1, MAX_ID, 3)]
    assert rows(hopspan.read_visits(spark, path)) == [(1, MAX_ID, 3)]
    with pytest.raises(FileExistsError):
        hopspan.snapshot_visits(visits_df, path)


def test_job_writes_histogram_and_quarantine_report(spark, tmp_path):
    write_with_hadoop(spark, tmp_path / "in/part-0", DIAMOND_EDGES[:1])
    write_with_hadoop(spark, tmp_path / "in/part-1", DIAMOND_EDGES[1:])
    (tmp_path / "in/_attempt").write_bytes(build_sequence_file([(4, 5)]))
    (tmp_path / "in/empty").touch()
    for output_dir in (tmp_path / "first", tmp_path / "second"):
        main([str(tmp_path / "in"), str(output_dir), "1"])
        assert read_output_text(output_dir) == "0\t4\n1\t4\n2\t1\n"
        report = json.loads(read_output_text(output_dir / "_set_aside"))
        assert report == {"file_name": "empty", "reason": "has no bytes"}


def test_success_marker_is_absent_when_report_write_fails(spark, tmp_path, monkeypatch):
    def raise_os_error(*_):
        raise OSError("made-up failure")

    files = decode_edge_files(
        create_df(
            spark, [("a", build_sequence_file(DIAMOND_EDGES)), ("b", b"")], FILES_SCHEMA
        )
    )
    monkeypatch.setattr(histogram, "write_report", raise_os_error)
    with pytest.raises(OSError, match="made-up"):
        histogram.write_hop_distribution(files, str(tmp_path / "out"), denom=1)
    assert not (tmp_path / "out/_SUCCESS").exists()


def test_job_reads_single_file(spark, tmp_path):
    write_with_hadoop(spark, tmp_path / "edges", DIAMOND_EDGES)
    main([str(tmp_path / "edges"), str(tmp_path / "out"), "1", "--max-depth", "1"])
    assert read_output_text(tmp_path / "out") == "0\t4\n1\t4\n"


def test_job_does_not_overwrite_existing_output(spark, tmp_path, capsys):
    (tmp_path / "edges").write_bytes(build_sequence_file(DIAMOND_EDGES))
    with pytest.raises(SystemExit):
        main([str(tmp_path / "edges"), str(tmp_path), "1"])
    assert "already exists" in capsys.readouterr().err
    assert [path.name for path in tmp_path.iterdir()] == ["edges"]


@pytest.mark.parametrize(
    ("denom", "complaint"),
    [
        ("0", "denom"),
        ("2147483648", "denom"),
        ("1.5", "denom"),
        ("1", "does not exist"),
    ],
)
def test_job_rejects_invalid_arguments(spark, tmp_path, capsys, denom, complaint):
    with pytest.raises(SystemExit):
        main([str(tmp_path / "missing"), str(tmp_path / "out"), denom])
    assert complaint in capsys.readouterr().err.splitlines()[-1]
    assert not (tmp_path / "out").exists()


def test_cli_runs_query_by_name(spark, small_data, tmp_path):
    result_path = str(tmp_path / "result")
    query_main(
        ["histogram_job", small_data, result_path, "--output", str(tmp_path / "tables")]
    )
    lines = [line for _, line in rows(spark.read.parquet(result_path))]
    assert lines and lines == read_output_text(tmp_path / "tables").splitlines()
