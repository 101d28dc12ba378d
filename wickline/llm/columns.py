"""Column expressions and DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)

MIN_DOC_ID = -(2**63)
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text() -> Column:
    """Return the document text as valid UTF-8, with null replaced by an empty string."""
    return coalesce(make_valid_utf8("text"), lit(""))


def text_key() -> Column:
    """Return a 64-bit text hash for use as a shuffle key. It can collide, so pair it with an id to identify a text."""
    return xxhash64(text())


def text_digest() -> Column:
    """Return the SHA-256 digest of the text, which is long enough to treat as unique."""
    return unhex(sha2(text(), 256))


def null_safe_doc_id() -> Column:
    """Return the document id, with null replaced by ``MIN_DOC_ID`` so that it sorts first."""
    return coalesce(col("doc_id").cast("long"), lit(MIN_DOC_ID))


def word_count() -> Column:
    """Count the words in the text, delimited by ASCII whitespace."""
    return regexp_count(text(), lit(_WORD_PATTERN)).cast("long")


def has_words() -> Column:
    return text().rlike(_WORD_PATTERN)


def uniform(*values: Column | str) -> Column:
    """Hash ``values`` to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(2**53)


def pack_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def pack_non_text_columns(docs: DataFrame, **columns: Column) -> DataFrame:
    """Like ``pack_columns``, but store ``text`` only once, at the top level, for operators that rewrite it."""
    packed_df = pack_columns(docs, text=text(), **columns)
    return packed_df.withColumn(
        "row", col("row").withField("text", lit(None).cast("string"))
    )


def unpack_columns(packed_df: DataFrame, *names: str, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the given columns, replacing existing columns of the same name."""
    result = {
        name.lower(): col("row")[name].alias(name)
        for name in packed_df.schema["row"].dataType.names
    }
    result |= {name: col(name) for name in names} | {
        name: column.alias(name) for name, column in columns.items()
    }
    return packed_df.select(*result.values())


def bounded_sample(rows: DataFrame, max_rows: int, *keys: Column | str) -> DataFrame:
    """Sample up to ``max_rows`` rows with the smallest hash of ``keys``, pre-filtering to keep the shuffle small."""
    fraction = (1.1 * max_rows + 100) / max(rows.count(), 1)
    return rows.where(uniform(*keys) < fraction).orderBy(uniform(*keys)).limit(max_rows)
