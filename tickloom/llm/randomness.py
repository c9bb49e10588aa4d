"""Statistical randomness tests for short strings, implemented as column expressions.

The null hypothesis is that characters are drawn independently and uniformly from the alphabet of the string's encoding.
This holds for machine-generated keys, but not for words, names or counters. Each test produces a z-score, and Fisher's
method combines their p-values.
"""

import math
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    cbrt,
    coalesce,
    exp,
    greatest,
    instr,
    length,
    lit,
    log,
    log1p,
    replace,
    signum,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    zip_with,
)

_BASE62 = digits + ascii_uppercase + ascii_lowercase
_CHAR_CLASSES = (digits, ascii_uppercase, ascii_lowercase, "+/-_")

#: Encodings as (name, alphabet, detection regex), from most to least specific. Single-case letters are classified as
#: base 32 or 36 only if the string also has a digit, because any plain word would fit those alphabets.
ENCODINGS = (
    ("decimal", digits, "[0-9]+"),
    ("hex", digits + "abcdef", "[0-9a-f]+"),
    ("hex_upper", digits + "ABCDEF", "[0-9A-F]+"),
    ("letters", ascii_uppercase + ascii_lowercase, "[A-Za-z]+"),
    ("base32", "234567" + ascii_uppercase, "[2-7A-Z]+"),
    ("base36", digits + ascii_lowercase, "[0-9a-z]+"),
    ("base36_upper", digits + ascii_uppercase, "[0-9A-Z]+"),
    ("base62", _BASE62, "[0-9A-Za-z]+"),
    ("base64", "+/" + _BASE62, "[0-9A-Za-z+/]+"),
    ("base64url", "-_" + _BASE62, "[0-9A-Za-z_-]+"),
    ("mixed", "+/-_" + _BASE62, "[0-9A-Za-z+/_-]+"),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def score_randomness(token: Column) -> Column:
    """Return a struct of the token's inferred ``encoding``, its ``length`` and its ``surprise``.

    ``surprise`` is the surprisal ``-ln p`` of the combined tests: near 1 for a random string and large for a structured
    one. The result is null if the token is null, has fewer than two characters or matches no encoding.
    """
    inferred_encoding = coalesce(
        *(
            when(token.rlike(rf"\A{pattern}\z"), _encoding_struct(name, alphabet))
            for name, alphabet, pattern in ENCODINGS
        )
    )

    def build_result(encoding: Column) -> Column:
        fields = (
            encoding["name"].alias("encoding"),
            length(token).alias("length"),
            _combined_surprisal(token, encoding),
        )
        return when(encoding.isNotNull(), struct(*fields))

    return when(length(token) >= 2, let(inferred_encoding, build_result))


def _encoding_struct(name: str, alphabet: str) -> Column:
    class_probabilities = [
        len(set(alphabet) & set(chars)) / len(alphabet) for chars in _CHAR_CLASSES
    ]
    return struct(
        lit(name).alias("name"),
        lit(alphabet).alias("alphabet"),
        lit(class_probabilities).alias("shares"),
    )


def _combined_surprisal(token: Column, encoding: Column) -> Column:
    alphabet = encoding["alphabet"]
    n_symbols = length(alphabet)
    centred_indices = transform(
        split(token, ""), lambda symbol: instr(alphabet, symbol) - (n_symbols + 1) / 2
    )

    def sum_surprisals(values: Column) -> Column:
        one_sided = array(
            _symbol_uniformity_test(token, n_symbols),
            _class_uniformity_test(token, encoding["shares"]),
        )
        two_sided = array(
            _runs_test(values), _serial_correlation_test(values, n_symbols)
        )
        return _sum_by(one_sided, _one_sided_surprisal) + _sum_by(
            two_sided, lambda z: _tail_surprisal(F.abs(z)) - math.log(2)
        )

    # The sum of four surprisals follows an Erlang distribution, whose survival function has this closed form.
    return let(
        let(centred_indices, sum_surprisals),
        lambda x: x - log(1 + x + x**2 / 2 + x**3 / 6),
    ).alias("surprise")


def _symbol_uniformity_test(token: Column, n_symbols: Column) -> Column:
    """Return the z-score of Pearson's chi-squared test that all symbols of the alphabet are equally frequent."""
    n = length(token)
    sum_squared_counts = _sum_by(
        array_distinct(split(token, "")),
        lambda symbol: (n - length(replace(token, symbol))) ** 2,
    )
    return _chi_squared_to_z_score(
        sum_squared_counts * n_symbols / n - n, n_symbols - 1
    )


def _class_uniformity_test(token: Column, probabilities: Column) -> Column:
    """Return the z-score of a chi-squared test on the counts of digits, uppercase, lowercase and special characters.

    With so few categories, even a short string has usable expected counts.
    """
    n = length(token)
    counts = array(
        *(n - length(translate(token, chars, "")) for chars in _CHAR_CLASSES)
    )
    terms = zip_with(
        counts, probabilities, lambda count, p: try_divide((count - n * p) ** 2, n * p)
    )
    return let(
        array_compact(terms),
        lambda valid_terms: _chi_squared_to_z_score(
            _sum_by(valid_terms, lambda term: term),
            greatest(size(valid_terms) - 1, lit(1)),
        ),
    )


def _runs_test(values: Column) -> Column:
    """Return the z-score of the runs test: adjacent symbols should switch alphabet halves 50% of the time."""
    n_pairs = size(values) - 1
    return _sum_by(_adjacent_products(values), signum) / sqrt(n_pairs)


def _serial_correlation_test(values: Column, n_symbols: Column) -> Column:
    """Return the z-score of the lag-1 autocorrelation of the symbols' alphabet indices."""
    variance = (n_symbols**2 - 1) / 12
    return (
        _sum_by(_adjacent_products(values), lambda product: product)
        / variance
        / sqrt(size(values) - 1)
    )


def _adjacent_products(values: Column) -> Column:
    return transform(
        F.slice(values, 2, size(values)), lambda value, index: value * values[index]
    )


def _chi_squared_to_z_score(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Convert a chi-squared statistic to a z-score using the Wilson-Hilferty transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)


def _tail_surprisal(z: Column) -> Column:
    """Approximate ``-ln P(Z > z)`` for ``z >= 0`` without underflow, following Börjesson and Sundberg (1979)."""
    return z**2 / 2 + log(
        math.sqrt(2 * math.pi) * (0.661 * z + 0.339 * sqrt(z**2 + 5.51))
    )


def _one_sided_surprisal(z: Column) -> Column:
    return when(z >= 0, _tail_surprisal(z)).otherwise(
        -log1p(-exp(-_tail_surprisal(-z)))
    )


def _sum_by(items: Column, func: Callable[[Column], Column]) -> Column:
    return aggregate(items, lit(0.0), lambda acc, item: acc + func(item))
