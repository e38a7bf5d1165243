"""Statistical tests of the null hypothesis that a string was drawn at random from its encoding's alphabet."""

import math
from collections import Counter
from itertools import pairwise
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

# Alphabets commonly used to encode keys, ordered from smallest to largest.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_letters,
    "base64": digits + ascii_letters + "+/",
    "base64url": digits + ascii_letters + "-_",
}
_SYMBOL_VALUES = {
    name: {symbol: value for value, symbol in enumerate(symbols)}
    for name, symbols in ENCODINGS.items()
}
# Special characters are too rare for their own class, so they are grouped with the digits.
_CHAR_CLASS_TABLE = str.maketrans(
    ascii_lowercase + ascii_uppercase + digits + "+/-_", "a" * 26 + "A" * 26 + "0" * 14
)
# These eight lowercase letters make up about two thirds of Latin-script text, but only an eighth of a base-62 key.
_CHAR_BIN_TABLE = _CHAR_CLASS_TABLE | str.maketrans(dict.fromkeys("aeinorst", "e"))


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that contains all of the token's characters, if any."""
    symbols = set(token)
    return next(
        (name for name, values in _SYMBOL_VALUES.items() if symbols <= values.keys()),
        None,
    )


def _chi_squared_p_value(statistic: float, dof: float) -> float:
    """Approximate the chi-squared p-value with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * dof)
    return (
        math.erfc((math.cbrt(statistic / dof) - 1 + variance) / math.sqrt(2 * variance))
        / 2
    )


def _two_sided_p_value(deviation: float, variance: float) -> float:
    return math.erfc(abs(deviation) / math.sqrt(2 * variance)) if variance > 0 else 1.0


def symbol_uniformity_p_value(token: str, encoding: str) -> float:
    """Return the p-value of Pearson's chi-squared test on symbol frequencies.

    Keys are far too short for the standard test, so the distribution is fitted to the statistic's exact second and
    third moments at this token length.
    """
    n, k = len(token), len(ENCODINGS[encoding])
    statistic = k / n * sum(count * count for count in Counter(token).values()) - n
    variance = 2 * (k - 1) * (n - 1) / n
    third_moment = 4 * (k - 1) * (n - 1) * (2 * n + k - 6) / n**2
    dof = 8 * variance**3 / third_moment**2
    return _chi_squared_p_value(
        dof + (statistic - k + 1) * math.sqrt(2 * dof / variance), dof
    )


def class_uniformity_p_value(token: str, encoding: str) -> float:
    """Return the p-value of Pearson's chi-squared test on digits, uppercase, and common and rare lowercase letters.

    Using few bins gives the test power on short tokens, even on names with the same uppercase frequency as a key.
    """
    alphabet = ENCODINGS[encoding]
    observed = Counter(token.translate(_CHAR_BIN_TABLE))
    expected = {
        char_bin: len(token) * size / len(alphabet)
        for char_bin, size in Counter(alphabet.translate(_CHAR_BIN_TABLE)).items()
    }
    return _chi_squared_p_value(
        sum(
            (observed[char_bin] - mean) ** 2 / mean
            for char_bin, mean in expected.items()
        ),
        len(expected) - 1,
    )


def runs(token: str) -> float:
    """Return the p-value of the Wald-Wolfowitz runs test on the most common character class versus all others."""
    classes = token.translate(_CHAR_CLASS_TABLE)
    (top_class, top_count), n = Counter(classes).most_common(1)[0], len(token)
    transitions = sum(
        (left == top_class) != (right == top_class) for left, right in pairwise(classes)
    )
    mean = 2 * top_count * (n - top_count) / n
    return _two_sided_p_value(
        max(abs(transitions - mean) - 0.5, 0), mean * (mean - 1) / (n - 1)
    )


def serial_correlation_p_value(token: str, encoding: str) -> float:
    """Return the p-value of the circular lag-1 autocorrelation of the symbol values."""
    values = [_SYMBOL_VALUES[encoding][symbol] for symbol in token]
    n = len(token)
    squared_sum = sum(values) ** 2
    scaled_variance = n * math.sumprod(values, values) - squared_sum
    if not scaled_variance:
        return 0.0
    correlation = (
        n * math.sumprod(values, values[1:] + values[:1]) - squared_sum
    ) / scaled_variance
    return _two_sided_p_value(
        correlation + 1 / (n - 1), n * (n - 3) / ((n + 1) * (n - 1) ** 2)
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Return the Bonferroni-corrected minimum of the four p-values. A small value suggests the token is not random."""
    p_values = (
        symbol_uniformity_p_value(token, encoding),
        class_uniformity_p_value(token, encoding),
        runs(token),
        serial_correlation_p_value(token, encoding),
    )
    return min(1.0, len(p_values) * min(p_values))
