"""Web archives (WARC 1.1) with an index, and reads of chosen records by byte range.

Every task writes one archive of gzip members, one per record, and an index row
per record: file, offset, length, URL and digest. Readers never scan an archive:
they sort the index rows of the records they want, join neighbouring ranges, and
read each range once.

A payload of at least ``revisit_bytes`` bytes that several pages share is stored
once, with the largest page id; the other pages become revisit records that name
it. Smaller payloads are always stored. Records hold the HTTP header, whose
Content-Length is the length of the full payload also in a revisit.

A null payload counts as empty. A null URL is left out of the record. Page ids
must be unique and not null. An empty table gives an empty index.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.llm.storage import arrow_folder, stored
from kontor.llm.workers import send_package

REVISIT_BYTES = 1000
GAP_BYTES = 64 << 10  # unwanted bytes read rather than starting another read
RANGE_BYTES = 8 << 20  # bytes read at once, unless one record is longer
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
INDEX = "page_id long, file string, offset long, length long, url string, digest string"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def plan_records(pages: DataFrame, html: str = "html", revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """page_id, url, payload, digest, and refers_to: the page whose record holds the same payload, else null."""
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    records = pages.select("page_id", F.col("url").cast("string"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = (
        records.filter(F.octet_length("payload") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
        .select("digest", "holder")
    )
    large = F.octet_length("payload") >= revisit_bytes
    return records.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(large & (F.col("holder") != F.col("page_id")), F.col("holder")).alias("refers_to")
    )


def record_bytes(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One uncompressed WARC record."""
    import base64
    from urllib.parse import quote

    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": None if refers_to is None else f"<{RECORD_ID}{refers_to}>",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``records`` (from :func:`plan_records`) below ``folder``; return the stored index.

    A task that runs again writes another file under a new name, and the index
    names only the files of the tasks that counted.
    """

    send_package(records.sparkSession)

    def write(batches):
        import gzip
        import uuid

        import pandas as pd

        files, path = arrow_folder(folder)
        files.create_dir(path, recursive=True)
        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        try:
            for batch in batches:
                rows = []
                for page_id, url, payload, digest, refers_to in batch.itertuples(index=False):
                    out = out or files.open_output_stream(f"{path}/{name}", compression=None)
                    target = None if pd.isna(refers_to) else int(refers_to)
                    member = gzip.compress(record_bytes(page_id, url, payload, digest, target, date), 6, mtime=0)
                    out.write(member)
                    rows.append((page_id, name, offset, len(member), url, digest))
                    offset += len(member)
                yield pd.DataFrame(rows, columns=["page_id", "file", "offset", "length", "url", "digest"])
        finally:
            if out:
                out.close()

    # Ids beyond 2**53 would lose digits if pandas read a column with nulls as floats.
    exact = records.withColumn("refers_to", F.col("refers_to").cast("string"))
    return stored(exact.select("page_id", "url", "payload", "digest", "refers_to").mapInPandas(write, INDEX), "warc-index")


def parse_record(member: bytes) -> tuple:
    """The fields of ``RECORD`` of one compressed record; the payload of a revisit is None."""
    import base64
    import gzip
    from urllib.parse import unquote

    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    number = lambda value: int(value[len(RECORD_ID) + 1 : -1])
    refers_to = fields.get("WARC-Refers-To")
    url = fields.get("WARC-Target-URI")
    return (
        number(fields["WARC-Record-ID"]),
        None if url is None else unquote(url),
        fields["WARC-Type"],
        None if refers_to is None else number(refers_to),
        size,
        base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        None if refers_to is not None else payload,
    )


def joined_ranges(places: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Sorted (offset, length) places in groups that are read at once."""
    group: list[tuple[int, int]] = []
    for offset, length in places:
        if group and (offset > sum(group[-1]) + GAP_BYTES or offset + length > group[0][0] + RANGE_BYTES):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the given index rows, each read by its byte range."""

    send_package(index.sparkSession)

    def read(batches):
        import pyarrow as pa

        files, path = arrow_folder(folder)
        for batch in batches:
            by_file: dict[str, list[tuple[int, int]]] = {}
            for row in batch.to_pylist():
                by_file.setdefault(row["file"], []).append((row["offset"], row["length"]))
            for name, places in by_file.items():
                with files.open_input_file(f"{path}/{name}") as archive:
                    for group in joined_ranges(sorted(places)):
                        first = group[0][0]
                        data = archive.read_at(sum(group[-1]) - first, first)
                        rows = [parse_record(data[o - first : o - first + n]) for o, n in group]
                        columns = list(zip(*rows))
                        if not with_payload:
                            columns[-1] = [None] * len(rows)
                        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
                        names = [field.split()[0] for field in RECORD.split(", ")]
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    wanted = index.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return wanted.mapInArrow(read, RECORD)
