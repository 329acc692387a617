"""The landing zone: listing delivered files, fetching their headers, reading CSV by header.

Everything goes through Hadoop's FileSystem API, so any store that Spark can read works the
same: local disk, HDFS or object stores.  Folder listings and header probes are requests sent
side by side from the driver; file contents are read by the executors only.  A file is known by
its full address, scheme and container included, exactly as written (not URL-encoded).

CSV files are read with Spark's CSV source and its default dialect (``header`` on,
every value a string): empty fields become null, short rows are padded with nulls,
long rows are cut, a byte-order mark and blank lines before the header are skipped and
``.gz`` files are decompressed.  Spark binds a multi-file read by position to the first
file's header, so files are grouped by their own header line and each group is read
once; columns are then matched by name across groups.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import fresh_dir

#: Stores that list everything below a folder in one request.
FLAT_STORES = ("s3a", "s3", "gs", "oss", "cosn", "obs")
#: Files that the file system's answer is cut into for Spark.
PAGE_FILES = 10_000
# Characters that Spark's path globbing would interpret; escaped so a listed file is read as itself.
GLOB_CHARACTERS = "\\[]{}*?"
#: Names that Spark's file sources pass over.
HIDDEN = r"^\.|^_[^=]*$|\._COPYING_$"
#: Requests to the file system at the same time.
REQUESTS = 32
_HEADER_PROBE_BYTES = 1 << 16
_URI = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/]*)?(/.*)$"


@dataclass(frozen=True)
class Zone:
    """A landing zone that lies at ``root``, while its files are known by addresses below ``known_as``.

    The two differ where a zone was moved or is mounted elsewhere, and its files keep their old addresses.
    """

    root: str
    known_as: str


def path_of(uri: str) -> str:
    """The path of a plain (not percent-encoded) URI, without scheme, bucket, container or host."""
    found = re.match(_URI, uri, re.DOTALL)
    return found[1] if found else uri


def decoded_path(uri: Column) -> Column:
    """``path_of`` for a percent-encoded URI column such as ``_metadata.file_path``."""
    return F.url_decode(F.replace(F.regexp_extract(uri, "(?s)" + _URI, 1), F.lit("+"), F.lit("%2B")))


def _open(spark: SparkSession, uri: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def root_uri(spark: SparkSession, root: str) -> str:
    """``root`` in full, with scheme and authority and without a slash at the end."""
    fs, path = _open(spark, root)
    return fs.makeQualified(path).toString().rstrip("/")


def place_of(spark: SparkSession, zone: str | Zone) -> tuple[str, str]:
    """Where a zone lies, in full, and what its files' addresses begin with instead: the same unless it says so."""
    base = root_uri(spark, zone.root if isinstance(zone, Zone) else zone)
    return base, zone.known_as if isinstance(zone, Zone) else base


def _status_writer(spark: SparkSession):
    """Turns lists of Hadoop's file statuses into JSON inside the JVM, so a whole page of files takes one call."""
    java, jackson = spark._jvm.java, spark._jvm.com.fasterxml.jackson
    status, path = (java.lang.Class.forName(f"org.apache.hadoop.fs.{name}") for name in ("FileStatus", "Path"))
    costly = java.util.HashSet()
    for name in ("symlink", "permission", "owner", "group"):  # some stores ask again for these, file by file
        costly.add(name)
    as_text = jackson.databind.module.SimpleModule().addSerializer(path, jackson.databind.ser.std.ToStringSerializer.instance)
    mapper = jackson.databind.ObjectMapper().registerModule(as_text)
    mapper.configure(jackson.databind.MapperFeature.USE_STATIC_TYPING, True)
    mapper.configOverride(status).setIgnorals(jackson.annotation.JsonIgnoreProperties.Value.forIgnoredProperties(costly))
    return mapper.writerFor(mapper.getTypeFactory().constructCollectionType(java.lang.Class.forName("java.util.List"), status))


def list_landing(spark: SparkSession, zone: str | Zone, flat: bool | None = None) -> DataFrame:
    """Every file of a landing zone at any depth, hidden and zero-byte files included.

    Columns: file_path (the full address), file_name, size_bytes, modified_ts and uri (where to
    read it).  Directories give no rows.

    With ``flat``, each top folder is listed with all that lies below it in one request, which object
    stores answer in pages whatever the number of folders; otherwise every folder is listed by itself.
    By default the store's scheme decides.  Files reach Spark as pages of JSON, not one by one.
    """
    base, known_as = place_of(spark, zone)
    fs, root = _open(spark, base + "/")
    writer, jvm = _status_writer(spark), spark._jvm
    flat = base.split(":", 1)[0] in FLAT_STORES if flat is None else flat

    def pages(folder: str, deep: bool) -> tuple[list[str], list[str]]:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        found = jvm.org.apache.hadoop.util.functional.RemoteIterators.toList(fs.listFiles(path, True) if deep else fs.listStatusIterator(path))
        texts, folders = [], []
        for start in range(0, found.size(), PAGE_FILES):
            text = writer.writeValueAsString(found.subList(start, min(start + PAGE_FILES, found.size())))
            entries = json.loads(text)
            linked = [e["path"] for e in entries if not e["file"] and not e["directory"] and fs.getFileStatus(jvm.org.apache.hadoop.fs.Path(e["path"])).isDirectory()]
            folders += [e["path"] for e in entries if e["directory"]] + linked
            texts.append(json.dumps([e for e in entries if e["path"] not in linked]) if linked else text)
        return texts, folders

    listed, level, deep = [], [root.toString()], False
    with ThreadPoolExecutor(REQUESTS) as pool:
        while level:
            found = list(pool.map(pages, level, [deep] * len(level)))
            listed += [(text,) for texts, _ in found for text in texts]
            level, deep = [folder for _, folders in found for folder in folders], flat
    entry = F.from_json("page", "array<struct<path string, len long, directory boolean, modificationTime long>>")
    files = spark.createDataFrame(listed, "page string").select(F.inline(entry)).where("NOT directory")
    return files.select(
        F.concat(F.lit(known_as), F.substr("path", F.lit(len(base) + 1))).alias("file_path"), F.substring_index("path", "/", -1).alias("file_name"),
        F.col("len").alias("size_bytes"), F.timestamp_millis("modificationTime").alias("modified_ts"), F.col("path").alias("uri"),
    )


def first_lines(spark: SparkSession, uri: str) -> tuple[str | None, bool]:
    """Header line and whether a data line follows, as Spark's CSV reader sees the file.

    Blank lines are skipped, a byte-order mark is dropped and ``.gz`` is decompressed.
    Reads only as far as the second non-blank line.
    """
    fs, path = _open(spark, uri)
    stream = fs.open(path)
    try:
        if uri.lower().endswith(".gz") and fs.getFileStatus(path).getLen():
            stream = spark._jvm.java.util.zip.GZIPInputStream(stream)
        data = b""
        while True:
            chunk = bytes(stream.readNBytes(_HEADER_PROBE_BYTES))
            data += chunk
            lines = re.split(r"\r\n|\n|\r", data.decode("utf-8", errors="replace").removeprefix("\ufeff"))
            found = [line for line in (lines[:-1] if chunk else lines) if line.strip()]
            if len(found) >= 2:
                return found[0], True
            if not chunk:
                return (found[0] if found else None), False
    finally:
        stream.close()


def probe_headers(spark: SparkSession, uris: Iterable[str]) -> list[tuple[str | None, bool, str | None]]:
    """``first_lines`` of every file, and the error's text for one that cannot be read."""

    def probe(uri: str) -> tuple[str | None, bool, str | None]:
        try:
            return (*first_lines(spark, uri), None)
        except Exception as exc:
            return None, False, f"{type(exc).__name__}: {exc}"

    with ThreadPoolExecutor(REQUESTS) as pool:
        return list(pool.map(probe, uris))


def readable_uri(spark: SparkSession, uri: str) -> str:
    """``uri``, or that of a copy with another name if Spark would pass over the file."""
    name = uri.rsplit("/", 1)[-1]
    if not re.search(HIDDEN, name):
        return uri
    fs, path = _open(spark, uri)
    copy = f"{root_uri(spark, fresh_dir(spark, 'hidden-file'))}/file-{name.removesuffix('._COPYING_')}"
    target_fs, target = _open(spark, copy)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(fs, path, target_fs, target, False, spark._jsc.hadoopConfiguration())
    return copy


def escape_glob(uri: str) -> str:
    return "".join("\\" + ch if ch in GLOB_CHARACTERS else ch for ch in uri)


def header_names_are_plain(header: str) -> bool:
    """True when the header's comma-separated names are distinct and non-empty."""
    names = [n.strip().strip('"') for n in header.split(",")]
    return all(names) and len(set(names)) == len(names)


def read_csv_group(spark: SparkSession, uris: list[str], header: str | None = None, options=None) -> DataFrame:
    """Read files that share one header line as all-string columns, plus ``_path`` (see ``path_of``).

    ``enforceSchema`` is switched off for plain headers, so a file whose header differs
    from the group's raises instead of having its values silently bound by position.
    """
    reader = spark.read.option("header", "true")
    if header is not None and header_names_are_plain(header):
        reader = reader.option("enforceSchema", "false")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.csv([escape_glob(u) for u in uris])
    return df.select("*", decoded_path(F.col("_metadata.file_path")).alias("_path"))
