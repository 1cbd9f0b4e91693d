"""Web archives in WARC format, compressed record by record with a shared Zstandard dictionary.

Each file trains a dictionary on its own first records and carries it in a leading
skippable frame, so it can be read on its own. A payload that another record already
holds is archived as a revisit that refers to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Frame types of the Zstandard format: one that decoders skip, and the one that WARC files keep their dictionary in.
SKIPPED, DICTIONARY = 0x184D2A50, 0x184D2A5D
# Spark's text writer ends every record with a separator. An empty skippable frame is one
# that decoders ignore, and all its bytes are ASCII.
SEPARATOR = struct.pack("<II", SKIPPED, 0).decode("ascii")
RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"


def warc_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One response, or a revisit without payload if it refers to another record."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:record:{record_id}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:record:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of RECORD. A response whose payload does not match its digest is an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    name = lambda field: field and field.removeprefix("<urn:record:").removesuffix(">")
    return {"record_id": name(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"], "target_uri": fields["WARC-Target-URI"],
            "refers_to": name(fields.get("WARC-Refers-To")), "payload_digest": digest,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload": None if revisit else payload}


def frames(data: memoryview) -> Iterator[tuple[int, memoryview]]:
    """(magic number, frame) of every frame: content for skippable ones, else the whole frame."""
    at = 0
    while at < len(data):
        magic = struct.unpack_from("<I", data, at)[0]
        if magic & 0xFFFFFFF0 == SKIPPED:
            end = at + 8 + struct.unpack_from("<I", data, at + 4)[0]
            yield magic, data[at + 8:end]
        else:
            end, more = at + zstandard.frame_header_size(data[at:at + 18]), True
            while more:
                block = int.from_bytes(data[end:end + 3], "little")
                # Bit 0 marks the last block, bits 1 and 2 its kind; a repeated byte is stored once.
                more = not block & 1
                end += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
            end += 4 * zstandard.get_frame_parameters(data[at:at + 18]).has_checksum
            yield magic, data[at:end]
        at = end


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   min_revisit_bytes: int = 0, level: int = 3, dictionary_bytes: int = 32_768, sample_bytes: int = 2**21) -> None:
    """Write one WARC record per row as .warc.zst files in the new folder path.

    Of rows with equal payloads of at least min_revisit_bytes, the one with the smallest
    id is the response and the others revisit it; rows that repeat that id are responses
    too. Null payloads are archived as empty ones, a null id as an empty record id. Each
    file's dictionary is trained on its first sample_bytes of records; files too small
    for that have none. An empty table gives files without records.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, packer = [], 0, None

        def begin() -> tuple[list[bytes], zstandard.ZstdCompressor]:
            try:
                trained = zstandard.train_dictionary(dictionary_bytes, [r[:2**17] for r in waiting], k=200, d=8)
            except zstandard.ZstdError:
                return [], zstandard.ZstdCompressor(level=level)
            raw = trained.as_bytes()
            return [struct.pack("<II", DICTIONARY, len(raw)) + raw], zstandard.ZstdCompressor(level=level, dict_data=trained)

        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                for r in batch.slice(at, 128).to_pylist():
                    record = warc_record(r["id"], r["url"], (r["payload"] or "").encode("utf-8", "replace"), r["refers_to"], date)
                    waiting.append(record)
                    size += len(record)
                if packer or size >= sample_bytes:
                    first, packer = ([], packer) if packer else begin()
                    yield pa.RecordBatch.from_pydict({"frame": first + [packer.compress(w) for w in waiting]})
                    waiting = []
        if waiting:
            first, packer = ([], packer) if packer else begin()
            yield pa.RecordBatch.from_pydict({"frame": first + [packer.compress(w) for w in waiting]})

    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha1(payload).alias("_digest"))
    repeated = (rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("_digest")
                .agg(F.min("_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1"))
    records = rows.join(repeated, "_digest", "left").select(
        F.coalesce(F.col("_id").cast("string"), F.lit("")).alias("id"), "url", "payload",
        F.when(~F.col("_id").eqNullSafe(F.col("_first")), F.col("_first")).cast("string").alias("refers_to"))
    (records.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", SEPARATOR).text(path))
    _name_archives(pages.sparkSession, path)


def _name_archives(spark: SparkSession, path: str) -> None:
    """Give the part files just written the ending that archive readers look for."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    for status in files.listStatus(folder):
        name = status.getPath().getName()
        if name.endswith(".txt"):
            files.rename(status.getPath(), spark._jvm.org.apache.hadoop.fs.Path(folder, name.removesuffix(".txt") + ".warc.zst"))


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the .warc.zst files in a folder, checked against its digest.

    Columns: record_id, record_type, target_uri, refers_to, payload_bytes and
    payload_digest of the full payload, and payload (null for revisits, and for all
    records if payloads is false).
    """
    names = [part.split()[0] for part in RECORD.split(", ")]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]
        for batch in batches:
            for content in batch.column(0):
                unpacker, out = zstandard.ZstdDecompressor(), []
                for magic, frame in frames(memoryview(content.as_buffer())):
                    if magic == DICTIONARY:
                        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(frame)))
                    elif magic & 0xFFFFFFF0 != SKIPPED:
                        out.append(parse_record(unpacker.decompress(frame)))
                        if not payloads:
                            out[-1]["payload"] = None
                    if len(out) == 256:
                        yield pa.RecordBatch.from_pylist(out, pa.schema(list(zip(names, kinds))))
                        out = []
                yield pa.RecordBatch.from_pylist(out, pa.schema(list(zip(names, kinds))))

    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(path)
    return found.select("content").mapInArrow(unpack, RECORD)
