"""Audit the fixity of replicated WARC files using Merkle trees.

Each file's records are the leaves of its tree. Internal nodes cover offset ranges, and each level
merges several ranges from the level below, up to a single root. Replicas are compared by root hash,
and only mismatched subtrees are traversed to locate the corrupt records.

`read_records` can process each replica independently, and its output is much smaller than the
archives. Each site can therefore hash its own replica and send the rows to wherever `audit` runs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    url_decode,
    when,
)

from deedlake import scratch
from deedlake.files import HadoopPath

# Every record starts with a version marker, WARC/1.0 or WARC/1.1.
_RECORD_START = "WARC/1."
_HEADER_BYTES = 4096
_COMPRESSED_FILE_PATTERN = r"\.(?:gz|bz2|zst)\z"
_RECORD_ID_PATTERN = r"(?i)\A[01]\r\n(?:[^\r\n]++\r\n)*?WARC-Record-ID: *+([^\r\n]++)"


def read_records(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Recursively read each named replica's folder and hash the records in every file.

    Returns `replica`, `archive` (the path relative to the folder), `offset`, `length`, `record_id`
    and the SHA-256 `digest`. Files are split at every version marker, ignoring declared lengths,
    so a corrupt header does not affect later records and files of any size can be read in
    parallel. A fragment that does not start with a header has a null `record_id`.

    A `.gz` file is read by a single task, as far as it can be decompressed, and its offsets refer
    to the uncompressed content. Bytes of an uncompressed file that Spark's reader skips, such as a
    byte-order mark, are reported as an extra trailing fragment so that the audit can detect them.
    """
    fragments = scratch.materialize(
        reduce(
            lambda acc, df: acc.union(df),
            (_read_fragments(spark, name, folder) for name, folder in replicas.items()),
        )
    )
    # Compute offsets as cumulative lengths, within each file block and then across blocks.
    block_keys = ["replica", "archive", "block"]
    blocks = scratch.materialize_with_metrics(
        fragments.groupBy(*block_keys, "plain_size")
        .agg(F.sum("length").alias("length"))
        .withColumn("origin", _preceding_length(block_keys[:-1], "block"))
    )
    start = (
        col("origin") + _preceding_length(block_keys, "position") - len(_RECORD_START)
    )
    # The marker prepended to a file's first fragment is not in the file, so subtract its length.
    length = col("length") + least("start", lit(0))
    return (
        fragments.join(blocks.lookup_of(*block_keys, "origin"), block_keys)
        .withColumn("start", start)
        .withColumns({"offset": greatest("start", lit(0)), "length": length})
        .filter(col("length") > 0)
        .select("replica", "archive", "offset", "length", "record_id", "digest")
        .unionByName(_find_unread_tails(blocks.rows), allowMissingColumns=True)
    )


def audit(
    records: DataFrame,
    replicas: Sequence[str],
    range_bytes: int = 256 * 1024,
    fanout: int = 64,
) -> DataFrame:
    """Find records in the output of `read_records` that differ between `replicas`.

    The trusted version is chosen by majority vote, with ties going to the replica listed first.
    Returns `archive`, `replica`, `record_id`, the `finding`, the record's `offset`, `length` and
    `digest` in that replica, and the repair source as `trusted_replica`, `trusted_offset` and
    `trusted_length`. A record is `altered`, `missing`, `unexpected`, or intact but `moved` to
    another offset. A missing record shifts all later ones, so records with the same shift are
    merged into one finding with their count as `records`, their byte range, and no id or digest.

    Records are matched by id, falling back to digest, and duplicates are matched in offset order.
    An absent or empty file has all its records reported missing, and empty input returns no
    findings. Rows with a null archive, offset or digest are treated as absent. Other replicas and
    columns are ignored.
    """
    if range_bytes < 1 or fanout < 2 or not replicas:
        raise ValueError(
            "An audit needs a replica, a positive range and a fanout of at least 2"
        )
    leaves = scratch.materialize_with_metrics(
        records.select("replica", "archive", "offset", "length", "record_id", "digest")
        .filter(col("replica").isin(*replicas))
        .dropna(subset=["archive", "offset", "digest"])
        .withColumn("slot", col("offset")),
        last=F.max("offset"),
    )
    # Each level is a (nodes, width) pair, where width is the number of slots per parent slot.
    levels = [(leaves.rows, range_bytes)]
    last_slot = (leaves.metrics["last"] or 0) // range_bytes
    while last_slot:
        levels.append((scratch.materialize(_build_parent_nodes(*levels[-1])), fanout))
        last_slot //= fanout

    nodes = _build_parent_nodes(*levels[-1])
    for children, width in reversed(levels):
        mismatched_nodes = scratch.lookup(_find_mismatched_nodes(nodes, len(replicas)))
        nodes = children.withColumn("parent", _parent_slot(width)).join(
            mismatched_nodes, ["archive", "parent"], "left_semi"
        )
    return _findings(nodes, replicas)


def _read_fragments(spark: SparkSession, replica: str, folder: str) -> DataFrame:
    """Split each file on the version marker and hash each fragment with the marker prepended."""
    options = {
        "lineSep": _RECORD_START,
        "recursiveFileLookup": True,
        "ignoreCorruptFiles": True,
    }
    value = col("value").cast("binary")
    content = concat(lit(_RECORD_START.encode()), value)
    header = decode(substring(value, 1, _HEADER_BYTES), "ISO-8859-1")
    depth = len(
        [
            part
            for part in str(HadoopPath(spark.sparkContext, folder)).split("/")
            if part
        ]
    )
    path = regexp_replace("_metadata.file_path", f"^(?:[^/]+/+){{{depth}}}", "")
    return (
        spark.read.options(**options)
        .text(folder)
        .select(
            lit(replica).alias("replica"),
            url_decode(replace(path, lit("+"), lit("%2B"))).alias("archive"),
            col("_metadata.file_block_start").alias("block"),
            when(
                ~path.rlike(_COMPRESSED_FILE_PATTERN), col("_metadata.file_size")
            ).alias("plain_size"),
            monotonically_increasing_id().alias("position"),
            F.length(content).cast("long").alias("length"),
            get(regexp_extract_all(header, lit(_RECORD_ID_PATTERN)), 0).alias(
                "record_id"
            ),
            sha2(content, 256).alias("digest"),
        )
    )


def _find_unread_tails(blocks: DataFrame) -> DataFrame:
    length = col("plain_size") - col("offset")
    digest = sha2(concat(lit("undelivered:"), length), 256)
    return (
        blocks.groupBy("replica", "archive", "plain_size")
        .agg((F.sum("length") - len(_RECORD_START)).alias("offset"))
        .filter(length > 0)
        .select(
            "replica",
            "archive",
            "offset",
            length.alias("length"),
            digest.alias("digest"),
        )
    )


def _preceding_length(partition_cols: Sequence[str], order_col: str) -> Column:
    return F.sum("length").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    ) - col("length")


def _parent_slot(width: int) -> Column:
    return expr(f"slot div {width}")


def _build_parent_nodes(children: DataFrame, width: int) -> DataFrame:
    """Build one parent node per `width` slots by hashing its children's slots and digests."""
    entries = sort_array(collect_list(struct("slot", "digest")))
    return (
        children.groupBy("replica", "archive", _parent_slot(width).alias("parent"))
        .agg(sha2(to_json(entries), 256).alias("digest"))
        .withColumnRenamed("parent", "slot")
    )


def _find_mismatched_nodes(nodes: DataFrame, replicas: int) -> DataFrame:
    """Return nodes that differ across replicas, keyed by `parent` for joining to their children."""
    return (
        nodes.groupBy("archive", col("slot").alias("parent"))
        .agg(
            ((count("*") < replicas) | (F.min("digest") != F.max("digest"))).alias(
                "differs"
            )
        )
        .filter("differs")
        .drop("differs")
    )


def _findings(records: DataFrame, replicas: Sequence[str]) -> DataFrame:
    version = struct("offset", "length", "digest")
    replica_versions = array(
        *[F.max(when(col("replica") == name, version)) for name in replicas]
    )
    occurrence = row_number().over(
        Window.partitionBy("archive", "key", "replica").orderBy("offset")
    )
    digests = col("held.digest")
    votes = transform(
        digests, lambda digest: size(F.filter(digests, lambda d: d.eqNullSafe(digest)))
    )
    trusted_index = array_position(votes, array_max(votes)).cast("int") - 1
    replica_names = lit(list(replicas))
    actual = col("found")
    trusted = col("held")[col("winner")]
    finding = (
        when(actual.isNull(), "missing")
        .when(trusted.isNull(), "unexpected")
        .when(actual["digest"] != trusted["digest"], "altered")
        .otherwise("moved")
    )
    return _merge_moved_records(
        records.withColumn("key", coalesce("record_id", "digest"))
        .withColumn("copy", occurrence)
        .groupBy("archive", "key", "record_id", "copy")
        .agg(replica_versions.alias("held"))
        .select(
            "*",
            trusted_index.alias("winner"),
            posexplode("held").alias("place", "found"),
        )
        .filter(~actual.eqNullSafe(trusted))
        .select(
            "archive",
            replica_names[col("place")].alias("replica"),
            "record_id",
            finding.alias("finding"),
            "found.*",
            replica_names[col("winner")].alias("trusted_replica"),
            trusted["offset"].alias("trusted_offset"),
            trusted["length"].alias("trusted_length"),
        )
    )


def _merge_moved_records(findings: DataFrame) -> DataFrame:
    def null_if_moved(column: str) -> Column:
        return when(col("finding") != "moved", col(column))

    def aggregate_byte_range(prefix: str) -> list[Column]:
        offset = f"{prefix}offset"
        length = f"{prefix}length"
        end = F.max(col(offset) + col(length))
        return [F.min(offset).alias(offset), (end - F.min(offset)).alias(length)]

    offset_shift = col("offset") - col("trusted_offset")
    position_key = struct(
        offset_shift, null_if_moved("offset"), null_if_moved("trusted_offset")
    )
    return (
        findings.withColumns(
            {name: null_if_moved(name) for name in ("record_id", "digest")}
        )
        .withColumn("place", position_key)
        .groupBy(
            "archive",
            "replica",
            "record_id",
            "finding",
            "digest",
            "trusted_replica",
            "place",
        )
        .agg(
            count("*").alias("records"),
            *aggregate_byte_range(""),
            *aggregate_byte_range("trusted_"),
        )
        .drop("place")
    )
