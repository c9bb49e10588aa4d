"""Column functions for tickers (provider format, ``^ALLMKT``) and symbols (stored format, ``ALLMKT``)."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    exists,
    length,
    lit,
    regexp_extract,
    replace,
    sha2,
    shiftright,
    shiftrightunsigned,
    translate,
    trim,
    upper,
    url_encode,
    when,
    xxhash64,
)

_MAX_FOLDER_NAME_LENGTH = 200
_ASCII = "".join(map(chr, range(0x20, 0x7F)))
_FULL_WIDTH = "\N{IDEOGRAPHIC SPACE}" + "".join(map(chr, range(0xFF01, 0xFF5F)))


def clean_symbol(ticker: Column | str) -> Column:
    """Convert a ticker to a symbol by removing every ``^``."""
    return replace(ticker, lit("^"), lit(""))


def normalize_ticker(ticker: Column | str) -> Column:
    """Normalize a ticker: convert full-width characters to ASCII, remove carets, trim spaces and uppercase."""
    return upper(trim(clean_symbol(translate(ticker, _FULL_WIDTH, _ASCII))))


def symbol_bucket(symbol: Column | str, buckets: Column | int) -> Column:
    """Return the symbol's bucket index, with the hash space split into ``buckets`` equal ranges."""
    return shiftright(shiftrightunsigned(xxhash64(symbol), 32) * buckets, 32).cast(
        "int"
    )


def symbol_folder(symbol: Column | str, buckets: int | None = None) -> Column:
    """Return a symbol's partition folder name: one per symbol, or one per `symbol_bucket` if ``buckets`` is set.

    Names are safe on any file system. They need not be reversible, because the symbol is also stored in the files.
    """
    if buckets:
        return concat(
            symbol_bucket(symbol, buckets).cast("string"), lit(f"-of-{buckets}")
        )
    encoded = translate(url_encode(symbol), "%*+", "___")
    return when(length(encoded).between(1, _MAX_FOLDER_NAME_LENGTH), encoded).otherwise(
        sha2(encoded, 256)
    )


def folder_may_contain(folder: Column, symbols: Sequence[str]) -> Column:
    """Check whether a `symbol_folder` matches any of the symbols, regardless of the bucket count it was written with."""
    buckets = regexp_extract(folder, r"^\d+-of-(\d+)$", 1).try_cast("int")

    def matches_folder(symbol: Column) -> Column:
        bucket_folder = concat_ws("-of-", symbol_bucket(symbol, buckets), buckets)
        return (folder == bucket_folder) | (folder == symbol_folder(symbol))

    return exists(lit(list(symbols)).cast("array<string>"), matches_folder)
