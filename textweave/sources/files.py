"""Raw files stored as rows ``(path, modified_at, content binary)``: charset labels,
decoding, Latin-1 to UTF-8 rewriting, and readers for the formats found in them
(mail CSV exports, column-oriented JSON, line corpora, stop-word lists, Avro).

Each file is one row, so every reader is a per-row expression plus an explode;
Spark spreads the files over tasks and nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textweave.functions.text import strip_ws

BOM = b"\xef\xbb\xbf"


def _as_latin1(content) -> Column:
    # ISO-8859-1 maps every byte to one character, so byte tests become regexes.
    return F.decode(content, "ISO-8859-1")


def encoding_label(content="content") -> Column:
    """'utf-8-bom' when the bytes start with EF BB BF; else 'ascii' when every byte
    is below 0x80; else 'utf-8' when the bytes are valid UTF-8; else 'latin-1'."""
    c = F.col(content) if isinstance(content, str) else content
    starts_bom = F.substring(c, 1, 3) == F.lit(BOM)
    ascii_only = _as_latin1(c).rlike(r"\A[\x00-\x7F]*\z")
    valid_utf8 = F.is_valid_utf8(c.cast("string"))
    return (F.when(starts_bom, "utf-8-bom").when(ascii_only, "ascii")
            .when(valid_utf8, "utf-8").otherwise("latin-1"))


def decode_by_label(content, label) -> Column:
    c = F.col(content) if isinstance(content, str) else content
    lab = F.col(label) if isinstance(label, str) else label
    no_bom = F.substring(c, 4, 1 << 30)
    return (F.when(lab == "utf-8-bom", utf8_text(no_bom))
            .when(lab == "latin-1", F.decode(c, "ISO-8859-1"))
            .otherwise(utf8_text(c)))


def encoding_audit(files: DataFrame) -> DataFrame:
    """One row per path: encoding label, decoded text, and how many files share the
    label (a grouped count joined back; the label set is tiny)."""
    labelled = files.select("path", encoding_label("content").alias("encoding"), "content")
    counts = labelled.groupBy("encoding").agg(F.count("*").cast("bigint").alias("n_with_label"))
    return (labelled.join(F.broadcast(counts), "encoding")
            .select("path", "encoding", decode_by_label("content", "encoding").alias("text"), "n_with_label"))


def latin1_to_utf8(files: DataFrame) -> DataFrame:
    """Files whose bytes are not valid UTF-8, decoded as ISO-8859-1: rows
    (path, n_bytes of the UTF-8 form, text)."""
    bad = files.filter(~F.is_valid_utf8(F.col("content").cast("string")))
    text = F.decode(F.col("content"), "ISO-8859-1")
    return bad.select("path", F.octet_length(F.encode(text, "UTF-8")).cast("bigint").alias("n_bytes"),
                      text.alias("text"))


def write_text_files(df: DataFrame, out_root: str, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """Write each row's text as a UTF-8 file at ``out_root`` + its path, from the
    executors, through a filesystem chosen by the URI (local, HDFS, S3 and others
    that pyarrow supports).  Returns (path, uri, n_bytes) per written file."""
    out_root = out_root.rstrip("/")

    def write(batches):
        import pandas as pd
        from pyarrow import fs as pafs
        filesystem, base = pafs.FileSystem.from_uri(out_root)
        for pdf in batches:
            uris, sizes = [], []
            for p, t in zip(pdf[path_col], pdf[text_col]):
                data = (t or "").encode("utf-8")
                target = base + "/" + p.lstrip("/")
                filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                with filesystem.open_output_stream(target) as fh:
                    fh.write(data)
                uris.append(out_root + "/" + p.lstrip("/"))
                sizes.append(len(data))
            yield pd.DataFrame({"path": pdf[path_col], "uri": uris, "n_bytes": sizes})

    return df.select(path_col, text_col).mapInPandas(write, "path string, uri string, n_bytes bigint")


def utf8_text(content="content") -> Column:
    """Bytes read as UTF-8; invalid sequences become U+FFFD instead of failing the
    task, so a stray Latin-1 file cannot stop a job over many files."""
    c = F.col(content) if isinstance(content, str) else content
    return F.make_valid_utf8(c.cast("string"))


def _lines(text: Column) -> Column:
    return F.split(text, "\r?\n")


def text_lines(files: DataFrame) -> DataFrame:
    """One row per non-empty stripped line: (path, line_no, text), where line_no is
    the 0-based position among all lines of the file, blank ones counted."""
    decoded = files.select("path", utf8_text("content").alias("t"))
    lines = decoded.select("path", F.posexplode(_lines(F.col("t"))).alias("line_no", "raw"))
    return (lines.select("path", F.col("line_no").cast("int"), strip_ws("raw").alias("text"))
            .filter(F.col("text") != ""))


def stop_list_union(files: DataFrame) -> DataFrame:
    """Every distinct word of the stop-word lists (one word per line, trimmed, empty
    lines dropped), case-sensitive, with the number of lists holding it."""
    words = files.select("path", F.explode(_lines(utf8_text("content"))).alias("w")) \
        .select("path", strip_ws("w").alias("word")).filter(F.col("word") != "")
    return words.distinct().groupBy("word").agg(F.count("*").cast("bigint").alias("n_lists"))


MAIL_CSV_FIELDS = ["email_id", "date", "sender", "recipients", "cc", "subject", "body"]


def mail_csv(files: DataFrame) -> DataFrame:
    """Parse mail export CSV files: one row per data line with (path, line_no) and the
    header's columns.  Fields may be double-quoted, holding commas and doubled
    quotes; empty fields are NULL; ``email_id`` is a bigint (NULL if not an
    integer).  Columns are found by name in each file's own header."""
    split = files.select("path", _lines(utf8_text("content")).alias("lines"))
    # The header travels with every line of its file, so no join is needed.
    with_header = split.select(
        "path", F.split(F.regexp_replace(F.get(F.col("lines"), 0), r"^\x{FEFF}", ""), ",").alias("header"),
        F.posexplode("lines").alias("i", "line"))
    # Only fields that have a header can be asked for.
    width = split.agg(F.max(F.size(F.split(F.get(F.col("lines"), 0), ",")))).first()[0] or 1
    schema = ", ".join(f"_c{i} string" for i in range(width))
    parsed = (with_header.filter((F.col("i") > 0) & (F.col("line") != ""))
              .withColumn("rec", F.from_csv(F.col("line"), schema, {"escape": '"', "mode": "PERMISSIVE"})))
    fields = F.array(*[F.col("rec")[f"_c{i}"] for i in range(width)])

    def field(name: str) -> Column:
        pos = F.array_position(F.transform("header", lambda h: F.lower(strip_ws(h))), F.lit(name))
        v = F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))
        return F.when(v != "", v)

    out = [F.col("path"), F.col("i").cast("int").alias("line_no"),
           field("email_id").try_cast("bigint").alias("email_id")]
    out += [field(n).alias(n) for n in MAIL_CSV_FIELDS[1:]]
    return parsed.select(*out)


def json_columns(files: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Read column-oriented JSON files (column name to an object of row label to
    value).  One row per (path, row_label) for every label found in any column; a
    column lacking the label, or holding JSON null, gives NULL.  ``columns`` maps
    the wanted column names to Spark types."""
    parsed = files.select("path", F.from_json(utf8_text("content"),
                                              "map<string, map<string, string>>").alias("m"))
    cells = (parsed.select("path", F.explode("m").alias("column", "vals"))
             .select("path", "column", F.explode("vals").alias("row_label", "value")))
    wide = cells.groupBy("path", "row_label").agg(
        *[F.max(F.when(F.col("column") == name, F.col("value"))).alias(name) for name in columns])
    return wide.select("path", "row_label",
                       *[F.col(n).try_cast(t).alias(n) for n, t in columns.items()])


def write_json_columns(df: DataFrame, path: str, label_col: str = "row_label",
                       shard_rows: int = 100_000) -> int:
    """Write ``df`` as column-oriented JSON (column name to an object of row label to
    value), JSON nulls kept.

    Rows are cut into shards of at most ``shard_rows`` labels by hashing the label;
    each shard is written as one JSON object in its own folder
    (``__shard=<k>/part-*.txt``), so no task ever holds more than one shard and the
    reader above reads the files back as they are.  Returns the shard count.
    """
    value_cols = [c for c in df.columns if c != label_col]
    n_rows = df.count()
    n_shards = max(1, -(-n_rows // shard_rows))
    keyed = df.withColumn("__shard", F.pmod(F.xxhash64(label_col), F.lit(n_shards)))
    maps = [F.map_from_entries(F.collect_list(F.struct(F.col(label_col).cast("string"), F.col(c)))).alias(c)
            for c in value_cols]
    objects = keyed.groupBy("__shard").agg(*maps)
    text = F.to_json(F.struct(*[F.col(c) for c in value_cols]), {"ignoreNullFields": "false"})
    objects.select("__shard", text.alias("value")).write.partitionBy("__shard").text(path)
    return n_shards


def avro_roundtrip(spark, in_path: str, out_path: str, writer_schema: str) -> DataFrame:
    """Read Avro records and write them back under a declared writer schema (JSON).
    Needs the spark-avro package on the classpath."""
    df = spark.read.format("avro").load(in_path)
    df.write.format("avro").option("avroSchema", writer_schema).save(out_path)
    return spark.read.format("avro").load(out_path)


FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])
