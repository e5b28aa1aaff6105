"""Read and write web archives as seekable Zstandard bundles.

A bundle is a `.warc.zst` file of WARC 1.1 records, grouped into independently compressed frames. The file ends
with a seek table in the Zstandard seekable format, so any Zstandard tool can still decompress it in full. An
index table maps each record ID to its bundle, frame and offset within that frame.

Tasks access bundles through PyArrow, which supports local and mounted directories, HDFS, S3 and GCS.
"""

import hashlib
import struct
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypath.llm.batches import arrow_schema
from tallypath.llm.columns import MAX_ID, text_or_empty
from tallypath.operators.joins import Lookup
from tallypath.runtime import files
from tallypath.runtime.files import resolve_arrow_path
from tallypath.runtime.sizing import get_shuffle_partitions

# Magic numbers and struct layouts of the Zstandard seekable format.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
TABLE_HEADER = "<II"
TABLE_ENTRY = "<II"
TABLE_FOOTER = "<IBI"
# WARC 1.1 profile for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Non-alphanumeric characters that need no percent-encoding in a URI.
URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
BLANK_LINE = b"\r\n\r\n"
FRAMES_PER_READ = 16

INDEX_SCHEMA = (
    "record_id string, page_id bigint, bundle string, frame int, offset int, length int"
)
RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, payload binary, payload_bytes bigint,"
    " payload_digest string, refers_to bigint, refers_to_record string"
)


class WarcArchive:
    """A directory of WARC bundles and their index."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self._bundles = f"{self.folder}/bundles"

    def write(
        self,
        pages: DataFrame,
        date: str = "1970-01-01T00:00:00Z",
        min_revisit_bytes: int = 100,
        frame_bytes: int = 256 * 1024,
        bundle_bytes: int = 64 * 1024**2,
    ) -> None:
        """Write one record per `(page_id, url, html)` row, all dated `date`. The directory must not exist.

        Identical payloads of at least `min_revisit_bytes` are deduplicated: pages with the smallest ID become
        response records and the rest become revisit records that refer to one of them. Null IDs sort last.
        A null `html` becomes an empty payload, a null `url` becomes `about:blank`, and invalid URI characters
        are percent-encoded. Duplicate rows produce identical records with the same ID. An oversized payload
        gets a larger frame rather than being split. Empty input produces an empty archive, and other columns
        are ignored.

        Bundles are content-addressed and the index lists only those written by successful tasks, so task
        retries are safe.
        """
        if files.exists(self.spark, self.folder):
            raise FileExistsError(self.folder)
        bundles_uri = self._bundles
        output_schema = arrow_schema(INDEX_SCHEMA)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                batch.slice(i, 1).to_pylist()[0]
                for batch in batches
                for i in range(len(batch))
            )
            records = (
                (row["record_id"], row["page_id"], _encode_record(row, date))
                for row in rows
            )
            frames = map(
                _compress_frame,
                _chunk_by_size(records, lambda record: len(record[-1]), frame_bytes),
            )
            for bundle in _chunk_by_size(
                frames, lambda frame: len(frame[0]), bundle_bytes
            ):
                yield pa.RecordBatch.from_pylist(
                    _write_bundle(bundles_uri, bundle), output_schema
                )

        _with_revisit_originals(pages, min_revisit_bytes).mapInArrow(
            write_partition, INDEX_SCHEMA
        ).write.parquet(f"{self.folder}/index")

    def index(self) -> DataFrame:
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read the records for the index rows in `entries` (default: all), returning `RECORD_SCHEMA` rows.

        Only the frames containing those records are read. A revisit record has no payload, but reports the size
        and SHA-256 digest of the original payload. A payload that does not match its digest raises an error.
        """
        bundles_uri = self._bundles
        output_schema = arrow_schema(RECORD_SCHEMA)

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, bundles_dir = resolve_arrow_path(bundles_uri)
            rows = (row for batch in batches for row in batch.to_pylist())
            for bundle_name, bundle_rows in groupby(rows, itemgetter("bundle")):
                with fs.open_input_file(f"{bundles_dir}/{bundle_name}") as bundle:
                    offsets = _read_frame_offsets(bundle)
                    for frame, frame_rows in groupby(bundle_rows, itemgetter("frame")):
                        data = zstandard.decompress(
                            bundle.read_at(
                                offsets[frame + 1] - offsets[frame], offsets[frame]
                            )
                        )
                        records = [
                            _decode_record(
                                data[row["offset"] : row["offset"] + row["length"]]
                            )
                            for row in frame_rows
                        ]
                        yield pa.RecordBatch.from_pylist(records, output_schema)

        return (
            (self.index() if entries is None else entries)
            .select("bundle", "frame", "offset", "length")
            .repartition(
                get_shuffle_partitions(self.spark),
                "bundle",
                F.expr(f"frame div {FRAMES_PER_READ}"),
            )
            .sortWithinPartitions("bundle", "frame")
            .mapInArrow(read_partition, RECORD_SCHEMA)
        )


def _with_revisit_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its record ID, payload digest and, for revisits, the `original` record it refers to.

    The aggregation uses digests rather than payloads, and only duplicated digests are joined back.
    """
    payload = text_or_empty("html").cast("binary")
    page_id = F.col("page_id").cast("bigint")
    records = pages.select(
        page_id,
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.sha2(payload, 256),
    )
    records = records.toDF("page_id", "url", "payload", "digest")
    # Name-based UUID: an MD5 hash with the version and variant digits set.
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    urn = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )
    records = records.withColumns(
        {"record_id": urn, "ordinal": F.coalesce("page_id", F.lit(MAX_ID))}
    )
    originals = (
        records.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(F.struct("ordinal", "record_id", "page_id")).alias("original"),
            F.max("ordinal").alias("last"),
        )
        .filter("original.ordinal < last")
    )
    joined = Lookup(originals.drop("last"), "digest").join(records, "left")
    return joined.withColumn(
        "original", F.expr("if(original.ordinal < ordinal, original, NULL)")
    ).drop("ordinal")


def _chunk_by_size(
    items: Iterable, size_fn: Callable, target_size: int
) -> Iterator[list]:
    """Yield chunks of consecutive items, ending each chunk once its total size reaches `target_size`."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def _compress_frame(records: list[tuple]) -> tuple[bytes, int, list[dict]]:
    """Compress records into one frame and return the frame, its uncompressed size and its index entries."""
    data = b"".join(record for *_, record in records)
    offsets = accumulate((len(record) for *_, record in records), initial=0)
    entries = [
        {
            "record_id": record_id,
            "page_id": page_id,
            "offset": offset,
            "length": len(record),
        }
        for (record_id, page_id, record), offset in zip(records, offsets)
    ]
    return (
        zstandard.ZstdCompressor(write_checksum=True).compress(data),
        len(data),
        entries,
    )


def _write_bundle(
    bundles_uri: str, frames: list[tuple[bytes, int, list[dict]]]
) -> list[dict]:
    """Write the frames and their seek table to a bundle file, and return its index rows."""
    seek_table = b"".join(
        struct.pack(TABLE_ENTRY, len(data), size) for data, size, _ in frames
    )
    seek_table += struct.pack(TABLE_FOOTER, len(frames), 0, SEEKABLE_MAGIC)
    fs, bundles_dir = resolve_arrow_path(bundles_uri)
    fs.create_dir(bundles_dir)
    temp_path = f"{bundles_dir}/_{uuid.uuid4().hex}"
    digest = hashlib.sha256()
    with fs.open_output_stream(temp_path, compression=None) as bundle:
        for data, _, _ in frames:
            bundle.write(data)
            digest.update(data)
        bundle.write(
            struct.pack(TABLE_HEADER, SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )
    bundle_name = f"{digest.hexdigest()[:32]}.warc.zst"
    fs.move(temp_path, f"{bundles_dir}/{bundle_name}")
    return [
        {**entry, "bundle": bundle_name, "frame": frame_index}
        for frame_index, frame in enumerate(frames)
        for entry in frame[-1]
    ]


def _read_frame_offsets(bundle: pa.NativeFile) -> list[int]:
    """Read the seek table and return each frame's start offset, followed by the last frame's end offset."""
    footer_bytes = struct.calcsize(TABLE_FOOTER)
    n_frames, _, magic = struct.unpack(
        TABLE_FOOTER, bundle.read_at(footer_bytes, bundle.size() - footer_bytes)
    )
    if magic != SEEKABLE_MAGIC:
        raise ValueError("The bundle does not end in a seek table.")
    table_bytes = n_frames * struct.calcsize(TABLE_ENTRY)
    seek_table = bundle.read_at(table_bytes, bundle.size() - footer_bytes - table_bytes)
    return list(
        accumulate(
            (size for size, _ in struct.iter_unpack(TABLE_ENTRY, seek_table)), initial=0
        )
    )


def _encode_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Page-ID": page["page_id"],
        "WARC-Profile": original and REVISIT_PROFILE,
        "WARC-Refers-To": original and f"<{original['record_id']}>",
        "WARC-Refers-To-Page-ID": original and original["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return warc_header.encode() + BLANK_LINE + block + BLANK_LINE


def _decode_record(record: bytes) -> dict:
    warc_header, http_header, payload = record.removesuffix(BLANK_LINE).split(
        BLANK_LINE, 2
    )
    fields, http_header = (
        dict(line.split(": ", 1) for line in part.decode().split("\r\n")[1:])
        for part in (warc_header, http_header)
    )
    is_response = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest."
        )
    page_ids = {
        name: int(value) for name, value in fields.items() if name.endswith("Page-ID")
    }
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": page_ids.get("WARC-Page-ID"),
        "url": fields["WARC-Target-URI"],
        "payload": payload if is_response else None,
        "payload_bytes": (
            len(payload) if is_response else int(http_header["Content-Length"])
        ),
        "payload_digest": digest,
        "refers_to": page_ids.get("WARC-Refers-To-Page-ID"),
        "refers_to_record": fields.get("WARC-Refers-To", "").strip("<>") or None,
    }
