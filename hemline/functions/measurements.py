"""Parse free-text body measurements and ratings into numbers and normalized labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemline.functions.numeric import clip, decimal_number
from hemline.functions.text import SPACES, regexp_extract_or_null, trim

# Unit conversion factors, and the fallback label for a missing or unparseable bra or cup size.
CM_PER_INCH = 2.54
KG_PER_POUND = 0.453592
UNKNOWN = "unknown"

# Cap the digit count to avoid overflowing a double.
_DIGITS = r"[0-9]{1,300}+"
_INTEGER = rf"([+-]?{_DIGITS})"
# Matches feet, a separator and optional inches, up to the end or the next separator. 'ft' counts as a
# separator only if the text has no apostrophe.
_HEIGHT = rf"\A{SPACES}{_INTEGER}{SPACES}('|ft(?=[^']*+\z)){SPACES}{_INTEGER}?{SPACES}(?:\z|\2)"
# Matches a band size followed by a cup size on a single line.
_BUST = r"\A([0-9]++)([a-zA-Z/\\+][^\n]*+)\z"
# Matches the entire leading sequence of digits and dots, provided it is a valid number.
_SIZE = rf"\A{SPACES}({_DIGITS}(?:\.[0-9]*+)?+|\.[0-9]++)(?![0-9.])"


def height_cm(height: Column | str) -> Column:
    """Convert a height such as ``5' 6"`` or ``5ft 6in`` to centimetres."""
    cleaned = F.replace(F.replace(height, F.lit('"')), F.lit("in"))
    feet = regexp_extract_or_null(cleaned, _HEIGHT, 1).cast("double")
    # Missing inches are captured as ''; appending '.0' makes that cast to 0.
    inches = F.concat(regexp_extract_or_null(cleaned, _HEIGHT, 3), F.lit(".0")).cast(
        "double"
    )
    return (12 * feet + inches) * CM_PER_INCH


def weight_kg(weight: Column | str) -> Column:
    """Convert a weight such as ``141lbs`` to kilograms."""
    return decimal_number(F.replace(F.lower(weight), F.lit("lbs"))) * KG_PER_POUND


def size_number(size: Column | str) -> Column:
    """Extract the leading number from a garment size: 6 for ``6 petite``, null for ``1.2.3``."""
    return regexp_extract_or_null(size, _SIZE).cast("double")


def cup_label(cup: Column | str) -> Column:
    """Normalize a cup size, e.g. ``DD+`` to ``dd``."""
    return F.coalesce(trim(F.replace(F.lower(cup), F.lit("+"))), F.lit(UNKNOWN))


def split_bust(bust: Column | str) -> tuple[Column, Column]:
    """Split a bust size such as ``32D+`` into band ``32`` and cup ``d``. Both are 'unknown' if parsing fails."""
    band, cup = (regexp_extract_or_null(trim(bust), _BUST, group) for group in (1, 2))
    return F.coalesce(band, F.lit(UNKNOWN)), cup_label(cup)


def band_label(band: Column) -> Column:
    """Format a band size as a label, e.g. 34.0 as ``34``. Null and non-integer values become 'unknown'."""
    return F.coalesce(
        F.when(band == F.rint(band), band.try_cast("bigint").cast("string")),
        F.lit(UNKNOWN),
    )


def parse_band_label(label: Column | str) -> Column:
    """Parse a label produced by :func:`band_label` back into a number."""
    return decimal_number(label)


def ten_point_rating(five_point_rating: Column | str) -> Column:
    """Parse a 0-5 rating and rescale it to 0-10, clipping out-of-range values."""
    return clip(decimal_number(five_point_rating) * 2, 0.0, 10.0)


def fit_value(fit: Column) -> Column:
    """Encode fit feedback as 1 for 'fit', -1 for 'small' or 'large', and 0 otherwise."""
    return F.when(fit == "fit", 1).when(fit.isin("small", "large"), -1).otherwise(0)
