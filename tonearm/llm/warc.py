"""Write web pages to WARC archives, and read archives of any size in parallel.

A task that starts mid-file can't distinguish a real record from one embedded in a payload, so the
reader verifies the chain of record boundaries:

1. Each task lists the candidate records in its split, with the offset of each one's successor,
   and follows those pointers to find where each chain exits the split.
2. Spark continues the pointer jumping across splits, doubling the distance on each iteration.
   Only candidates reachable from the start of the file are real records.
3. Each split is parsed from its single verified entry point. Payloads are never shuffled.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tonearm.llm.batches import join_by_row_key, limit_batch_bytes, row_key
from tonearm.llm.warc_records import BLANK_LINE, GZIP_WBITS, ArchiveRange
from tonearm.operators.skew import salted_lookup
from tonearm.session import get_shuffle_partitions
from tonearm.sources.folders import Folder, escape_glob
from tonearm.sources.task_files import resolve_path, open_file
from tonearm.workspace import materialize

SPLIT_BYTES = 8 * 1024**2

_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS_PER_BATCH = 512
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1_000,
    gzip_level: int | None = 1,
    date: str = "1970-01-01T00:00:00Z",
) -> int:
    """Write a record per ``(page_id, url, html)`` row to a new folder and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as the response, and the others as revisit records without a payload. Each task writes
    one archive, which is renamed to its final path only once complete.

    A null html becomes an empty payload, and payloads are never truncated. A null url becomes
    ``about:blank``, and line breaks in urls are percent-encoded. A page with a null id is always a
    response. Duplicate rows produce duplicate records, other columns are ignored, and empty input
    produces no archives.
    """
    output_dir = Folder(pages.sparkSession, folder)
    if output_dir.entry_count():
        raise FileExistsError(f"{output_dir} is not empty.")
    pages = pages.select(
        F.col("page_id").alias("doc_id"),
        "url",
        F.coalesce("html", F.lit("")).alias("text"),
    )
    with_original = join_by_row_key(
        pages, _find_revisits(pages, min_revisit_bytes), "left"
    )
    output_dir.create()
    limit_batch_bytes(pages.sparkSession)
    write_partition = partial(
        _write_archive, folder=str(output_dir), gzip_level=gzip_level
    )
    with_digest = with_original.withColumn("digest", F.sha1("text"))
    record_counts = with_digest.select(
        _serialize_record(date).alias("record")
    ).mapInArrow(write_partition, "records long")
    return record_counts.agg(F.sum("records")).first()[0] or 0


def read_records(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read all records from an archive or folder of archives, uncompressed or gzipped per record.

    Each row has the ``file``, the ``offset``, the WARC ``fields`` keyed by lowercase name, and the
    content block split into ``http_head`` (null for non-HTTP records) and ``payload``. Empty files
    yield no records. A truncated or corrupt file raises a ValueError if ``strict`` is set, and
    otherwise yields the records before the corruption.
    """
    listing = spark.read.format("binaryFile").load(
        escape_glob(path), recursiveFileLookup=True
    )
    files = listing.select(F.col("path").alias("file"), "length").where(
        F.col("length") > 0
    )
    files = materialize(files, "archives")
    n_splits = F.ceil(F.col("length") / split_bytes)
    total_splits, max_splits = files.agg(F.sum(n_splits), F.max(n_splits)).first()
    n_partitions = min(total_splits or 1, get_shuffle_partitions(spark))

    start = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes)))
    splits = files.withColumn("start", start).select(
        "file", "start", F.least(F.col("start") + split_bytes, "length").alias("end")
    )
    candidates = splits.repartition(n_partitions).mapInArrow(
        _find_candidates, "file string, offset long, successor long, exit long"
    )
    entries = _find_reachable_entries(
        materialize(candidates, "candidates"), max_splits or 1
    )
    if strict:
        _validate_record_chains(files, entries)
    ranges = entries.select(
        "file", F.col("offset").alias("start"), F.col("exit").alias("end")
    )
    return ranges.repartition(n_partitions).mapInArrow(
        _parse_ranges, from_arrow_schema(_RECORD_SCHEMA)
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Return the page and full-payload digest of each response or revisit from `read_records`.

    A revisit takes ``payload_bytes`` and ``payload_digest`` (hex SHA-1) from the response it
    references, whose page id is in ``refers_to``. All three are null if that response is missing.
    """
    fields = F.col("fields")
    metadata = records.select(
        fields["warc-page-id"].try_cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["warc-target-uri"].alias("url"),
        fields["warc-record-id"].alias("record_id"),
        fields["warc-refers-to"].alias("original"),
    )
    metadata = materialize(metadata, "records")
    responses = metadata.where(F.col("record_type") == "response")
    revisits = metadata.where(F.col("record_type") == "revisit")
    payload_cols = "payload_bytes", "payload_digest"
    originals = responses.select(
        F.col("record_id").alias("original"),
        F.col("page_id").alias("refers_to"),
        *payload_cols,
    )
    resolved_revisits = salted_lookup(
        revisits.drop(*payload_cols),
        originals.distinct(),
        "original",
        "left",
        spread_by="record_id",
    )
    page_index = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return page_index.select(
        "page_id", *payload_cols, "record_type", "refers_to", "url"
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Find the ``original`` of each page with a duplicate payload. Only digests are shuffled."""
    large_pages = pages.where(
        (F.octet_length("text") >= min_bytes) & F.col("doc_id").isNotNull()
    )
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    digests = materialize(
        large_pages.select("doc_id", row_key().alias("key"), digest), "digests"
    )
    original = F.max("doc_id").alias("original")
    groups = digests.groupBy("digest").agg(original, F.count("*").alias("n"))
    duplicate_groups = materialize(groups.where(F.col("n") > 1), "repeated")
    with_original = salted_lookup(
        digests, duplicate_groups, "digest", spread_by="doc_id"
    )
    revisits = with_original.where(F.col("doc_id") < F.col("original")).select(
        "key", "original"
    )
    return materialize(revisits.distinct(), "revisits")


def _serialize_record(date: str) -> Column:
    def format_field(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value))

    def make_record_id(page_id_col: str) -> Column:
        """Build a name-based UUID, so that a revisit can derive the id of its response."""
        hex_digest = F.md5(F.concat_ws(" ", page_id_col, "digest"))
        uuid_pattern = "(.{8})(.{4}).(...).(...)(.+)"
        return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    is_revisit = F.col("original").isNotNull()
    blank_line = F.lit(BLANK_LINE.decode())
    payload = F.when(is_revisit, "").otherwise(F.col("text"))
    http_head = F.concat(F.lit(_HTTP_HEAD), F.octet_length("text"), blank_line)
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        format_field("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        format_field("WARC-Record-ID", make_record_id("doc_id")),
        format_field("WARC-Date", date),
        format_field("WARC-Target-URI", F.coalesce(url, F.lit("about:blank"))),
        format_field("WARC-Page-ID", F.col("doc_id")),
        format_field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        format_field("WARC-Profile", F.when(is_revisit, _REVISIT_PROFILE)),
        format_field("WARC-Refers-To", F.when(is_revisit, make_record_id("original"))),
        format_field("Content-Type", "application/http; msgtype=response"),
        format_field(
            "Content-Length", F.octet_length(http_head) + F.octet_length(payload)
        ),
    )
    return F.concat(header, blank_line, http_head, payload, blank_line).cast("binary")


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, gzip_level: int | None
) -> Iterator[pa.RecordBatch]:
    """Write to a hidden per-attempt temp file and rename it, so task retries are idempotent."""
    records = (record for batch in batches for record in batch["record"].to_pylist())
    if (first_record := next(records, None)) is None:
        return
    task_context = TaskContext.get()
    file_system, dir_path = resolve_path(folder)
    file_name = f"pages-{task_context.partitionId():06}.warc" + (
        "" if gzip_level is None else ".gz"
    )
    temp_path = f"{dir_path}/.{file_name}.{task_context.taskAttemptId()}.open"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        for count, record in enumerate(chain([first_record], records), start=1):
            is_uncompressed = gzip_level is None
            file.write(
                record
                if is_uncompressed
                else zlib.compress(record, gzip_level, GZIP_WBITS)
            )
    file_system.move(temp_path, f"{dir_path}/{file_name}")
    yield pa.record_batch({"records": [count]})


def _open_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, ArchiveRange]]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        with open_file(row["file"]) as file:
            yield row["file"], ArchiveRange(file, row["start"], row["end"])


def _find_candidates(splits: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each candidate's ``successor`` and ``exit``, where its chain in the split ends."""
    for path, split in _open_ranges(splits):
        offsets, successors = (
            np.array(list(split.candidates()), np.int64).reshape(-1, 2).T
        )
        has_next = np.isin(successors, offsets)
        tails = np.where(
            has_next, np.searchsorted(offsets, successors), np.arange(len(offsets))
        )
        while not np.array_equal(tails, next_tails := tails[tails]):
            tails = next_tails
        columns = {
            "offset": offsets,
            "successor": successors,
            "exit": successors[tails],
        }
        yield pa.record_batch({"file": pa.repeat(path, len(offsets))} | columns)


def _find_reachable_entries(candidates: DataFrame, max_splits: int) -> DataFrame:
    """Return the candidates where the record chain from the start of a file enters a split."""
    join_keys = ["file", "offset"]
    targets = candidates.select(
        "file", F.explode(F.array("exit", F.lit(0))).alias("offset")
    )
    entries = candidates.join(targets.distinct(), join_keys).select(
        *join_keys,
        "exit",
        F.col("exit").alias("jump"),
        (F.col("offset") == 0).alias("reached"),
    )
    entries = materialize(entries, "entries")
    for _ in range((max_splits - 1).bit_length()):
        reached_targets = entries.where("reached").select(
            "file", F.col("jump").alias("offset"), F.lit(True).alias("landed")
        )
        next_jumps = entries.select(
            "file", F.col("offset").alias("jump"), F.col("jump").alias("next")
        )
        joined = entries.join(reached_targets, join_keys, "left").join(
            next_jumps, ["file", "jump"], "left"
        )
        is_reached = (F.col("reached") | F.col("landed").isNotNull()).alias("reached")
        entries = joined.select(
            *join_keys, "exit", F.col("next").alias("jump"), is_reached
        )
        entries = materialize(entries, "entries")
    return entries.where("reached")


def _validate_record_chains(files: DataFrame, entries: DataFrame) -> None:
    chain_ends = entries.groupBy("file").agg(F.max("exit").alias("end"))
    chains = files.join(chain_ends, "file", "left").withColumn(
        "end", F.zeroifnull("end")
    )
    for corrupt in chains.where(F.col("end") < F.col("length")).orderBy("file").take(1):
        raise ValueError(
            f"{corrupt.file} has no whole WARC record at byte {corrupt.end}."
        )


def _parse_ranges(ranges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, archive in _open_ranges(ranges):
        for records in batched(archive.records(), _RECORDS_PER_BATCH):
            rows = [
                (path, offset, fields, *_split_http_block(fields, block))
                for offset, fields, block in records
            ]
            yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)


def _split_http_block(
    fields: dict[str, str], block: bytes
) -> tuple[bytes | None, bytes]:
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return None, block
    head, _, payload = block.partition(BLANK_LINE)
    return head, payload
