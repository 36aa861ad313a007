"""Removes boilerplate lines duplicated across documents, such as menus, footers and licence notices."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    md5,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
)

from haunts.llm.corpus import (
    BROADCAST_IDS,
    ROW_KEY,
    attach,
    let,
    row_key,
    materialize_and_free_shuffle,
    sanitized_text,
)

_WHITE_SPACE = " \t\n\v\f\r"


def drop_common_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Remove common lines from ``text``, and add ``n_lines`` (the original line count) and ``n_dropped``.

    Text is split on ``\\n``, and lines are normalized for comparison by trimming ASCII whitespace and lowercasing
    A-Z. A normalized line with at least ``min_chars`` code points that appears in at least ``min_docs`` documents
    is removed from every document except the one with the largest ``doc_id``.

    Null or empty text counts as one empty line and is returned as an empty string. Rows with the same ``doc_id``
    count as one document. All rows with a null ``doc_id`` also count as one document, which sorts before every id.
    """
    lines = materialize_and_free_shuffle(_hash_lines(docs, min_chars))
    common_lines = lines.join(
        _select_canonical_docs(lines, min_docs), ["line_hash", "salt"]
    )
    dropped_lines = common_lines.filter(~col("doc_id").eqNullSafe(col("keeper")))
    dropped_positions = materialize_and_free_shuffle(
        dropped_lines.groupBy(*ROW_KEY).agg(collect_set("position").alias("positions"))
    )
    n_dropped = dropped_positions.agg(F.sum(size("positions"))).first()[0] or 0
    return attach(
        docs,
        (
            broadcast(dropped_positions)
            if n_dropped <= BROADCAST_IDS
            else dropped_positions
        ),
        _reassemble_text,
        dropped_positions,
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one hashed row per line that has at least ``min_chars`` characters after trimming.

    Salting by ``doc_id`` spreads a frequent line across the shuffle partitions to avoid skew.
    """
    n_salts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = docs.select(
        "doc_id", *row_key(), split(sanitized_text(), "\n").alias("lines")
    )
    lines = lines.select(
        "doc_id", *ROW_KEY, posexplode("lines").alias("position", "line")
    )
    stripped = btrim("line", lit(_WHITE_SPACE))
    ascii_lowercased = translate(
        stripped, string.ascii_uppercase, string.ascii_lowercase
    )
    # Fast path: lower() is much faster than translate() and gives the same result for ASCII-only lines.
    normalized = when(
        octet_length("line") == length("line"), lower(stripped)
    ).otherwise(ascii_lowercased)
    return lines.filter(length(stripped) >= min_chars).select(
        "doc_id",
        *ROW_KEY,
        "position",
        unhex(md5(normalized)).alias("line_hash"),
        pmod(F.hash("doc_id"), lit(n_salts)).alias("salt"),
    )


def _select_canonical_docs(lines: DataFrame, min_docs: int) -> DataFrame:
    """Return ``line_hash, salt, keeper`` per common line and salt. ``keeper`` is the document that retains the line."""
    line_docs = lines.select("line_hash", "salt", "doc_id").distinct()
    partial_counts = line_docs.groupBy("line_hash", "salt").agg(
        count("*").alias("n_docs"), F.max("doc_id").alias("largest")
    )
    line_window = Window.partitionBy("line_hash")
    totals = partial_counts.withColumns(
        {
            "n_docs": F.sum("n_docs").over(line_window),
            "keeper": F.max("largest").over(line_window),
        }
    )
    return totals.filter(col("n_docs") >= min_docs).select(
        "line_hash", "salt", "keeper"
    )


def _reassemble_text(positions: Column) -> dict[str, Column]:
    def concat_retained_lines(lines: Column) -> Column:
        retained_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(retained_positions, lambda position: lines[position]), "\n"
        )

    all_lines = split(sanitized_text(), "\n")
    return {
        "text": when(positions.isNull(), sanitized_text()).otherwise(
            let(all_lines, concat_retained_lines)
        ),
        "n_lines": size(all_lines).cast("bigint"),
        "n_dropped": coalesce(array_size(positions), lit(0)).cast("bigint"),
    }
