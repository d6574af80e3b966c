"""Write web pages to dictionary-compressed WARC archives and read them back.

An archive is a ``.warc.zst`` file.  It begins with a skippable frame that
holds a Zstandard dictionary made from records of that archive.  Each record
follows as a frame of its own, so that one record can be read by its offset.
A payload that an earlier page already has is stored once; later pages hold a
``revisit`` record that names it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblog.llm.staging import Staging

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32 << 10
#: A new archive is begun after so many bytes of payload.
ARCHIVE_BYTES = 16 << 20
#: Archives that one task reads at most.
ARCHIVES_PER_TASK = 8
#: Records from which an archive's dictionary is made.
SAMPLE_RECORDS = 256
SAMPLE_BYTES = 4 << 20
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which leaves out the payload."""
    revisit = refers_to is not None
    block = HTTP_HEAD + (b"" if revisit else payload)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Payload-Length": str(len(payload)),
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> bytes:
    """A dictionary from the first records; plain content where there are too few."""
    sample, size = [], 0
    for r in records[:SAMPLE_RECORDS]:
        sample.append(r[: 64 << 10])
        size += len(sample[-1])
        if size > SAMPLE_BYTES:
            break
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"".join(sample)[:DICTIONARY_BYTES]


def write_archive(path: str, records: list[bytes]) -> None:
    store, inner = fs.FileSystem.from_uri(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    held = _dictionary(records)
    squeeze = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(held)).compress
    with store.open_output_stream(inner, compression=None) as out:
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(held)) + held)
        for r in records:
            out.write(squeeze(r))


def read_archive(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and payload of each record."""
    store, inner = fs.FileSystem.from_uri(path)
    with store.open_input_stream(inner, compression=None) as source:
        magic, size = struct.unpack("<II", source.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{path} does not begin with a dictionary")
        held = zstandard.ZstdCompressionDict(source.read(size))
        lines = zstandard.ZstdDecompressor(dict_data=held).stream_reader(source, read_across_frames=True)
        lines = io.BufferedReader(lines, 1 << 20)
        while lines.readline():
            fields = {}
            while (line := lines.readline()) != b"\r\n":
                name, _, value = line.decode().rstrip("\r\n").partition(": ")
                fields[name] = value
            block = lines.read(int(fields["Content-Length"]))
            lines.read(4)
            yield fields, block[len(HTTP_HEAD) :]


def _page(value: str | None) -> int | None:
    number = (value or "").removeprefix("<urn:page:").rstrip(">")
    return int(number) if number else None


def write_pages(pages: DataFrame, folder: str, smallest_revisit: int = 0) -> DataFrame:
    """Archive pages (``page_id``, ``url``, ``html``) below ``folder``.

    ``folder`` is a URI that executors can write to.  Of equal payloads of at
    least ``smallest_revisit`` bytes the page with the smallest id is written in
    full.  A null html is an empty payload; a page without an id is always
    written in full.  Returns ``archive`` and ``n_records`` for each archive; it is
    computed once, so every archive listed is complete.
    """
    staging = Staging(pages.sparkSession, "warc")
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    first = keyed.filter(F.octet_length("html") >= smallest_revisit).groupBy("digest")
    first = staging.table(
        first.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"), "first"
    )
    refers_to = F.when(F.col("first") < F.col("page_id"), F.col("first"))
    ready = keyed.join(first, "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))

    def write(batches):
        held, size = [], 0

        def close():
            path = f"{folder}/{uuid.uuid4().hex}.warc.zst"  # a retried task leaves no half archive in the list
            write_archive(path, held)
            return pa.RecordBatch.from_pydict({"archive": [path], "n_records": [len(held)]})

        for batch in batches:
            for i in range(batch.num_rows):
                page_id, url, html, refers_to = (batch.column(k)[i].as_py() for k in range(4))
                held.append(record(page_id, url, html.encode(), refers_to))
                size += len(held[-1])
                if size > ARCHIVE_BYTES:
                    yield close()
                    held, size = [], 0
        if held:
            yield close()

    return staging.table(ready.mapInArrow(write, "archive string, n_records long"), "archives")


def read_pages(archives: DataFrame) -> DataFrame:
    """The records of the listed archives (column ``archive``).

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are those of the full
    payload; ``payload`` itself is null for a revisit.
    """
    names = [f.split()[0] for f in READ.split(", ")]

    def read(batches):
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                rows, size = [], 0
                for fields, payload in read_archive(path):
                    revisit = fields["WARC-Type"] == "revisit"
                    rows.append(
                        (
                            _page(fields["WARC-Record-ID"]),
                            fields.get("WARC-Target-URI"),
                            fields["WARC-Type"],
                            int(fields["WARC-Payload-Length"]),
                            fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                            _page(fields.get("WARC-Refers-To")),
                            None if revisit else payload,
                        )
                    )
                    size += len(payload)
                    if size > ARCHIVE_BYTES // 4:
                        yield _table(rows, names)
                        rows, size = [], 0
                if rows:
                    yield _table(rows, names)

    # Spark would put all these short rows into one task; a fixed number spreads the archives behind them.
    count = archives.count()
    tasks = max(1, min(count, archives.sparkSession.sparkContext.defaultParallelism), -(-count // ARCHIVES_PER_TASK))
    return archives.select("archive").repartition(tasks).mapInArrow(read, READ)


def _table(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives in the session's shared folder, as a full URI."""
    path = spark._jvm.org.apache.hadoop.fs.Path(Staging(spark, "warc-archives").root)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.makeQualified(path).toString().replace("file:/", "file:///").replace("file:////", "file:///")
