"""Write pages to WARC archives and read archives in parallel splits with verified record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so it reports every
candidate record offset along with the offset of its successor. Only the start of the file is a known boundary;
pointer jumping from there finds the chain of real records, and all other candidates are rejected.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    encode,
    explode,
    isnull,
    length,
    lit,
    map_from_entries,
    row_number,
    sequence,
    sha1,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from parcelshift.llm import warc_format
from parcelshift.llm.batches import slice_text_blocks
from parcelshift.llm.corpus import null_to_empty
from parcelshift.llm.files import resolve_filesystem
from parcelshift.operators.joins import lookup_join
from parcelshift.sources.paths import SharedPath
from parcelshift.sources.scratch import Save, materialize, workspace

_FILE_SCHEMA = pa.schema(
    {"file": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)
_CANDIDATE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "split": pa.int64(),
        "offset": pa.int64(),
        "successor": pa.int64(),
        "exit": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)
_TASK_BYTES = 128 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 0,
    compression_level: int | None = 1,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row to archives in a new folder, and return ``file``, ``n_records`` and ``n_bytes``.

    The payload is the full HTML in UTF-8, with null treated as empty. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the first row by id, then URL (nulls last), is stored as a response, and the rest, including
    duplicate rows, as revisit records. The id is written to ``WARC-Page-ID``; a null id or URL omits its field. Other
    columns are ignored, and empty input produces an empty folder. ``compression_level=None`` disables compression.

    Files are renamed to their final name only once complete, so a retried task leaves no partial archive.
    """
    output_path = SharedPath(pages.sparkSession, folder)
    output_path.make_folder()
    payloads = pages.select(
        col(id_column).alias("id"),
        col(url_column).alias("url"),
        encode(null_to_empty(html_column), "UTF-8").alias("payload"),
    ).withColumns({"sha1": sha1("payload"), "size": length("payload")})
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive, folder=output_path.uri(), level=compression_level, date=date
    )
    with workspace(pages.sparkSession) as save:
        records = _records_to_write(payloads, min_revisit_bytes, save)
        return materialize(
            records.mapInArrow(write_partition, from_arrow_schema(_FILE_SCHEMA))
        )


def read_warc(
    spark: SparkSession,
    folder: str,
    split_bytes: int = 2 << 20,
    allow_damaged: bool = False,
) -> DataFrame:
    """Read all records from the ``.warc`` and ``.warc.gz`` files in a folder, in splits of ``split_bytes``.

    Each row has the record's location (``file``, ``offset``, ``length``), ``record_type``, ``record_id``,
    ``refers_to``, ``url``, all header ``fields``, the ``payload`` and ``payload_digest``, the base32 SHA-1 of the
    payload as read. Records may be longer than a split. A record chain that breaks before the end of its file raises
    an error, unless ``allow_damaged`` is set, in which case the records before the break are returned.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    with workspace(spark) as save:
        files = save(
            listing.filter("length > 0").select(col("path").alias("file"), "length")
        )
        max_bytes, total_bytes = files.agg(
            zeroifnull(F.max("length")), zeroifnull(F.sum("length"))
        ).first()
        n_partitions = max(
            spark.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES
        )
        split_offsets = sequence(lit(0), col("length") - 1, lit(split_bytes))
        splits = files.withColumn("split", explode(split_offsets)).repartition(
            n_partitions, "file", "split"
        )
        candidates = save(
            splits.mapInArrow(
                partial(_scan, split_bytes=split_bytes),
                from_arrow_schema(_CANDIDATE_SCHEMA),
            )
        )
        entries = save(
            _find_split_entry_records(
                candidates, (max(max_bytes - 1, 0) // split_bytes).bit_length(), save
            )
        )
        if not allow_damaged:
            _validate_record_chains(files, entries)
        successors = candidates.groupBy("file", "split").agg(
            map_from_entries(collect_list(struct("offset", "successor"))).alias(
                "successors"
            )
        )
        verified = materialize(entries.drop("exit").join(successors, ["file", "split"]))
    return verified.repartition(n_partitions, "file", "split").mapInArrow(
        _read_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def with_originals(records: DataFrame) -> DataFrame:
    """Add ``original``, a struct of the response that a revisit refers to. It is null for other record types."""
    responses = records.filter("record_type = 'response'").dropDuplicates(["record_id"])
    originals = responses.select(
        col("record_id").alias("refers_to"), struct("*").alias("original")
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = lookup_join(records.filter(is_revisit), originals, ["refers_to"])
    return records.filter(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _records_to_write(df: DataFrame, min_revisit_bytes: int, save: Save) -> DataFrame:
    """Build responses with their payload and revisits with their ``original``. ``copy`` numbers duplicate rows.

    Each task deduplicates payloads before the shuffle, and revisits are built from counts alone.
    """
    sort_key = struct(
        isnull("id").alias("no_id"), "id", isnull("url").alias("no_url"), "url"
    )
    copy_number = explode(sequence(lit(1), "count"))
    large_payloads = df.filter(col("size") >= min_revisit_bytes)
    responses = large_payloads.withColumn(
        "copy", row_number().over(Window.partitionBy("sha1").orderBy(sort_key))
    )
    counts = save(large_payloads.groupBy("sha1", "size", "id", "url").count())
    revisits = (
        lookup_join(
            counts,
            counts.groupBy("sha1").agg(F.min(sort_key).alias("original")),
            ["sha1"],
            "inner",
        )
        .withColumn("copy", copy_number)
        .filter((col("copy") > 1) | ~sort_key.eqNullSafe(col("original")))
    )
    records = responses.filter("copy = 1").unionByName(
        revisits, allowMissingColumns=True
    )
    if min_revisit_bytes > 0:
        small_payloads = (
            df.filter(col("size") < min_revisit_bytes).groupBy(*df.columns).count()
        )
        records = records.unionByName(
            small_payloads.withColumn("copy", copy_number), allowMissingColumns=True
        )
    return records.withColumn("payload", coalesce("payload", lit(b""))).drop("count")


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, level: int | None, date: str
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for block in slice_text_blocks(batch["payload"])
        for row in batch[block].to_pylist()
    )
    if (first_row := next(rows, None)) is None:
        return
    task_context = TaskContext.get()
    fs, path = resolve_filesystem(folder)
    filename = f"part-{task_context.partitionId():06d}.warc" + (
        "" if level is None else ".gz"
    )
    temp_path = f"{path}/.attempt-{task_context.taskAttemptId()}"
    n_records = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for row in chain([first_row], rows):
            record = _format_page(row, date)
            archive.write(
                record
                if level is None
                else zlib.compress(record, level, warc_format.GZIP_WINDOW)
            )
            n_records += 1
        n_bytes = archive.tell()
    fs.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch(
        [[f"{folder}/{filename}"], [n_records], [n_bytes]], schema=_FILE_SCHEMA
    )


def _format_page(row: dict, date: str) -> bytes:
    def make_record_id(page: dict, copy_number: int) -> str:
        return f"<{uuid5(NAMESPACE_URL, repr((page['url'], page['id'], row['sha1'], date, copy_number))).urn}>"

    original = row["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(row, row["copy"]),
        "WARC-Date": date,
        "WARC-Target-URI": row["url"],
        "WARC-Page-ID": row["id"],
        "WARC-Payload-Digest": "sha1:" + warc_format.base32(bytes.fromhex(row["sha1"])),
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = warc_format.REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(original, 1)
        fields["WARC-Refers-To-Target-URI"] = original["url"]
        fields["WARC-Refers-To-Date"] = date
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n"
    return warc_format.format_record(fields, http_header.encode() + row["payload"])


@contextmanager
def _open_range(file: str, start: int, stop: int) -> Iterator[warc_format.ReadAt]:
    """Yield a buffered random-access reader, prefetching the bytes from ``start`` to ``stop`` in one request."""
    fs, path = resolve_filesystem(file)
    with fs.open_input_file(path) as source:
        file_size = source.size()
        buffer = source.read_at(min(stop, file_size) - start, start)

        def read(offset: int, size: int) -> bytes:
            nonlocal start, buffer
            end = min(offset + size, file_size)
            if offset < end and not start <= offset <= end <= start + len(buffer):
                start, buffer = offset, source.read_at(
                    min(max(size, 1 << 18), file_size - offset), offset
                )
            return buffer[offset - start : end - start] if offset < end else b""

        yield read


def _scan(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate record with its ``successor`` and the ``exit`` offset where its chain leaves the split."""
    for split in (split for batch in batches for split in batch.to_pylist()):
        start, stop = split["split"], min(split["split"] + split_bytes, split["length"])
        if split["file"].endswith(".gz"):
            magic, find_record_end = warc_format.GZIP_MAGIC, warc_format.gzip_record_end
        else:
            magic, find_record_end = (
                warc_format.PLAIN_MAGIC,
                warc_format.plain_record_end,
            )
        with _open_range(split["file"], start, stop + len(magic)) as read:
            matches = re.finditer(
                re.escape(magic), read(start, split_bytes + len(magic) - 1)
            )
            ends = {
                start + match.start(): find_record_end(read, start + match.start())
                for match in matches
            }
        exits: dict[int, int | None] = {}
        for offset, end in reversed(ends.items()):
            if end is not None:
                exits[offset] = end if end >= stop else exits.get(end)
        rows = [
            split | {"offset": offset, "successor": ends[offset], "exit": exits[offset]}
            for offset in exits
        ]
        yield pa.RecordBatch.from_pylist(rows, _CANDIDATE_SCHEMA)


def _find_split_entry_records(
    candidates: DataFrame, n_iterations: int, save: Save
) -> DataFrame:
    """Return the first candidate in each split that is reachable from the start of its file.

    Uses pointer jumping: in each iteration, reached candidates mark their targets and every pointer is replaced by
    its target's pointer. This follows a chain through ``2 ** n_iterations`` splits.
    """
    join_keys = ["file", "offset"]
    targets = candidates.select("file", col("exit").alias("offset")).distinct()
    entries = save(
        candidates.filter("offset = 0").unionByName(
            candidates.join(targets, join_keys, "left_semi")
        )
    )
    pointers = entries.select(
        *join_keys, col("exit").alias("target"), (col("offset") == 0).alias("reached")
    )
    for _ in range(n_iterations):
        reached = pointers.filter("reached AND target IS NOT NULL")
        marked_targets = reached.selectExpr(
            "file", "target AS offset", "true AS marked"
        )
        next_pointers = pointers.selectExpr(
            "file", "offset AS target", "target AS further"
        )
        pointers = save(
            pointers.join(marked_targets, join_keys, "left")
            .join(next_pointers, ["file", "target"], "left")
            .selectExpr(
                *join_keys,
                "further AS target",
                "reached OR marked IS NOT NULL AS reached",
            )
        )
    return entries.join(pointers.filter("reached"), join_keys, "left_semi").drop(
        "successor"
    )


def _validate_record_chains(files: DataFrame, entries: DataFrame) -> None:
    exit_offsets = entries.select("file", col("exit").alias("length"))
    if damaged := files.join(exit_offsets, ["file", "length"], "left_anti").take(5):
        raise ValueError(
            f"the records break off before the end of {', '.join(row.file for row in damaged)}"
        )


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, entry_offset, pairs in zip(
            batch["file"].to_pylist(), batch["offset"].to_pylist(), batch["successors"]
        ):
            successors, bounds = dict(pairs.as_py()), [entry_offset]
            while bounds[-1] in successors:
                bounds.append(successors[bounds[-1]])
            with _open_range(file, entry_offset, bounds[-1]) as read:
                rows = [
                    _parse_stored_record(file, start, read(start, stop - start))
                    for start, stop in zip(bounds, bounds[1:])
                ]
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_stored_record(file: str, offset: int, raw_bytes: bytes) -> dict:
    record = (
        zlib.decompress(raw_bytes, warc_format.GZIP_WINDOW)
        if file.endswith(".gz")
        else raw_bytes
    )
    if warc_format.plain_record_end(
        lambda start, size: record[start : start + size], 0
    ) != len(record):
        raise ValueError(
            f"the gzip member at {offset} of {file} does not hold exactly one record"
        )
    fields, payload = warc_format.parse_record(record)
    return {
        "file": file,
        "offset": offset,
        "length": len(raw_bytes),
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "fields": fields,
        "payload": payload,
        "payload_digest": warc_format.base32(hashlib.sha1(payload).digest()),
    }
